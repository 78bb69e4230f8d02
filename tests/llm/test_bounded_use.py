"""What text jobs leave on disk and send out of Python."""

from __future__ import annotations

import glob
import os
import tempfile
import time

from pyspark.sql import functions as F

from edrates.llm import line_dedup
from edrates.llm.tables import materialize


def test_written_tables_leave_no_shuffle_files(spark):
    def shuffle_files() -> set[str]:
        root = os.environ.get("SPARK_LOCAL_DIRS", tempfile.gettempdir())
        return set(glob.glob(f"{root}/blockmgr-*/*/shuffle_*"))

    before = shuffle_files()
    table = materialize(spark.range(5_000).groupBy((F.col("id") % 977).alias("k")).count(), "grouped")
    deadline = time.time() + 20
    while shuffle_files() - before and time.time() < deadline:
        time.sleep(0.2)
    assert not shuffle_files() - before and table.count() == 977


def test_anchors_are_chosen_before_they_leave_python(spark):
    lines = [" ".join(f"word{(7 * k + j) % 40}" for j in range(12)) for k in range(40)]
    docs = spark.createDataFrame([(k, "\n".join(lines[k:k + 9])) for k in range(20)], "doc_id long, text string")
    every = line_dedup.line_anchors(docs, "doc_id", "text")
    wanted = every.where("hash % 5 = 0")
    chosen = line_dedup.line_anchors(docs, "doc_id", "text", line_dedup._hash_set(spark, wanted.select("hash").distinct()))
    assert wanted.count() and sorted(chosen.collect()) == sorted(wanted.collect())
