"""Row numbering and dense ids without a single-partition window.

A global ``row_number()`` window moves every row into one task.  Here rows are
range-partitioned and sorted on the ordering columns (Spark samples the keys,
so a hot leading key is split by the later ones), the sorted result is
checkpointed to the shared folder so that its partitions are stable, and each
row's number is its position in its partition plus the row count of the
earlier partitions.  Only one count per partition reaches the driver's plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edrates.session import shared_dir


def _order_columns(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in cols]


def row_numbers(df: DataFrame, order_by: Sequence[str | Column], name: str = "row_id",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1..n in the order of ``order_by`` (ties in an arbitrary but fixed order)."""
    spark = df.sparkSession
    shared_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _order_columns(order_by)
    ordered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .checkpoint(eager=True))
    local = ordered.withColumns({"_pid": F.spark_partition_id(),
                                 "_mid": F.monotonically_increasing_id()})
    local = local.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_off"))
    out = local.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_off") + F.col("_pos") + 1).cast("long")).drop(
        "_pid", "_mid", "_pos", "_off")


def dense_ids(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: the 1-based rank of the row's key among distinct keys, ascending."""
    distinct = df.select(*keys).distinct()
    ids = row_numbers(distinct, list(keys), name).withColumn(name, F.col(name).cast("int"))
    return df.join(ids, list(keys), "left")
