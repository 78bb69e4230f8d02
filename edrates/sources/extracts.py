"""Declared-schema readers for the raw extracts.

Parquet extracts are read with the declared schema, so Catalyst prunes columns
and pushes filters into the scan.  CSV releases are read as text and cast with
``try_cast``: a malformed value becomes null instead of failing the whole job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edrates.schemas import SCHEMAS
from edrates.session import new_output_dir
from edrates.sources.sinks import write_table


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read Parquet table ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files of a CSV release in groups of equal header lines, in no set order."""
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("at"))
    headers = lines.groupBy("file").agg(F.min_by("value", "at").alias("header"))
    # paths come as addresses, in which only a plus sign stands for itself
    name = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    return [r.files for r in headers.groupBy("header").agg(F.sort_array(F.collect_list(name)).alias("files")).collect()]


def read_csv_extract(spark: SparkSession, path: str, name: str,
                     null_tokens: tuple[str, ...] = ("*",), multi_line: bool = False) -> DataFrame:
    """Read a CSV release of table ``name``: a file, folder or pattern (header row, quoted fields).

    Columns are matched by each file's own header and cast to the declared types, so
    files may order them differently; columns a file lacks are null, extra columns are
    ignored.  Text cells equal to one of ``null_tokens`` in a numeric column become
    null.  ``multi_line`` allows line breaks inside quoted fields, at the price of one
    task per file.
    """
    schema, parts = SCHEMAS[name], []
    for files in files_by_header(spark, path):
        raw = (spark.read.option("header", True).option("quote", '"')
               .option("escape", '"').option("multiLine", multi_line).csv(files))
        present, cols = set(raw.columns), []
        for field in schema.fields:
            c = F.col(f"`{field.name}`")
            if field.name not in present:
                c = F.lit(None).cast(field.dataType)
            elif field.dataType.typeName() != "string":
                cleaned = F.when(F.trim(c).isin(list(null_tokens)), None).otherwise(F.trim(c))
                c = cleaned.try_cast(field.dataType)
            cols.append(c.alias(field.name))
        parts.append(raw.select(*cols))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def load_csv_releases(spark: SparkSession, folders: dict[str, str]) -> dict[str, DataFrame]:
    """Load a CSV release of each named table and write it as a typed table; returns the written tables."""
    loaded = {}
    for name, path in folders.items():
        table = write_table(read_csv_extract(spark, path, name, multi_line=True), new_output_dir(spark, f"{name}-release"))
        loaded[name] = spark.read.schema(SCHEMAS[name]).parquet(table)
    return loaded
