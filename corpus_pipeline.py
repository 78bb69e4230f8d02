"""Clean, deduplicate, decontaminate and mix a text corpus.

``STAGES`` lists the steps in order.  Each takes the session, the documents that the
step before kept, and the folder of Parquet tables; all but the last return the
columns of ``documents``.  ``run`` applies them, writing each result to the shared
folder and reading it back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edrates.llm.decontamination import drop_contaminated
from edrates.llm.line_dedup import drop_repeated_lines
from edrates.llm.mixing import mix_sources
from edrates.llm.quality import keep_good
from edrates.llm.simhash import drop_near_copies
from edrates.llm.tables import materialize, read_table


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or read like no language."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of lines that stand in an earlier document."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return drop_contaminated(docs, read_table(spark, root, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and sample documents so that sources reach their target weights."""
    return mix_sources(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near copies", near_copies),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mix", source_mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
