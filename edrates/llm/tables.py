"""Shared helpers: reading a table, keeping an intermediate result, free column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edrates.session import new_output_dir, shuffles_removed
from edrates.sources.extracts import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(root, name))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into a new folder under ``spark.checkpoint.dir`` and read it back.

    The copy survives lost executors, is computed once however often it is used,
    and lets the planner see its true size when it picks a join strategy.
    """
    path = new_output_dir(df.sparkSession, name)
    with shuffles_removed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_in_buckets(df: DataFrame, name: str, key: str) -> DataFrame:
    """As ``materialize``, but dealt into buckets by ``key``, so that joins on it leave these rows where they are.

    Buckets need an entry in the catalog while the table is opened; it goes again, the files stay.
    """
    spark, path = df.sparkSession, new_output_dir(df.sparkSession, name)
    table = path.rsplit("/", 1)[1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with shuffles_removed(spark):
        df.write.format("parquet").bucketBy(buckets, key).option("compression", "zstd").option("path", path).saveAsTable(table)
    kept = spark.table(table)
    spark.sql(f"DROP TABLE {quoted(table)}")
    return kept


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the first of ``name_1``, ``name_2``... that ``df`` doesn't have yet."""
    taken = {c.lower() for c in df.columns}
    out, n = name, 0
    while out.lower() in taken:
        n += 1
        out = f"{name}_{n}"
    return out


def quoted(name: str) -> str:
    """Column name as an identifier, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def with_row_key(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``df`` with ``row_id`` and ``row_text`` (a hash), which rows share only if they are copies of each other."""
    return df.withColumns({"row_id": F.col(quoted(id_col)), "row_text": F.xxhash64(F.col(quoted(text_col)))})


def same_row(df: DataFrame, keys: DataFrame, id_col: str, text_col: str):
    """Join condition between a table and row keys taken from it."""
    return df[quoted(id_col)].eqNullSafe(keys["row_id"]) & (F.xxhash64(df[quoted(text_col)]) == keys["row_text"])
