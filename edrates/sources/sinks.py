"""Writing result tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from edrates.session import new_output_dir


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                fmt: str = "parquet") -> str:
    """Write ``df`` to a new folder ``path`` and return the path.

    The folder must not exist yet: jobs write each run to a fresh folder, so an
    earlier result is never removed.  ``fmt`` is ``parquet`` or ``csv`` (with a
    header row).
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def write_report(spark: SparkSession, name: str, measures: dict[str, int]) -> str:
    """Write the ``measures`` of a run (measure, n) beside its results and return the path."""
    return write_table(spark.createDataFrame(list(measures.items()), "measure string, n long"),
                       new_output_dir(spark, f"{name}-report"))
