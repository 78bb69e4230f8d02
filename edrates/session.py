"""Spark session settings and shared-folder helpers.

Every job in this package runs on an existing ``SparkSession``.  Jobs that
materialise intermediate results (checkpoints, written tables) use the folder
named by ``spark.checkpoint.dir``; on a cluster that setting must point at a
shared file system, so the package never falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Settings the package relies on: adaptive execution (runtime re-planning,
#: partition coalescing and skew-join splitting) and a UTC session clock so that
#: month and week dates never shift.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "edrates",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set in ``spark.checkpoint.dir``.

    The setting is also applied to the SparkContext so that
    ``DataFrame.checkpoint()`` writes there.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or an object store) before running this job")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/edrates-output/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that end in this block remove their shuffle files at once.

    Otherwise these stay on the executors' disks until the driver happens to collect its
    garbage, which may be many queries later.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)
