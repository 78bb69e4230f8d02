"""Context shares attached to the model tables: referral mix and timing mix.

Each share is one conditional-sum aggregation over de-duplicated rows, so a
whole mix table costs one shuffle whatever the number of sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edrates.functions import pct
from edrates.plans.catalog import Extracts
from edrates.plans.sql_common import AGE_SQL, recode_sql
from edrates.schemas import REFERRAL_SOURCES

BOARD_GRAIN = ["Month", "HBT", "Age"]
SITE_GRAIN = ["Month", "HBT", "TreatmentLocation", "DepartmentType", "Age"]
TIMING_BOARD_GRAIN = ["Month", "HBT"]
TIMING_SITE_GRAIN = ["Month", "HBT", "TreatmentLocation", "DepartmentType"]


def referral_mix(referral_rows: DataFrame, grain: list[str],
                 sources: list[tuple[str, str]] | None = None) -> DataFrame:
    """Percentage of attendances per referral source, one ``pct_ref_<source>`` column each.

    ``referral_rows`` are de-duplicated rows with recoded sources and banded
    ages; rows without an age band are dropped.  A share is 0 when the cell has
    no attendances from that source and null when the cell total is 0; sources
    outside the list count in the total only.
    """
    sources = sources or REFERRAL_SOURCES
    n = F.col("NumberOfAttendances")
    sums = [F.expr(f"coalesce(sum(CASE WHEN Referral = '{label}' THEN NumberOfAttendances END), 0)")
            .alias(f"_s{i}") for i, (label, _) in enumerate(sources)]
    cells = (referral_rows.where(F.col("Age").isNotNull()).groupBy(*grain)
             .agg(F.sum(n).alias("_total"), *sums))
    return cells.selectExpr(*grain, *[f"try_divide(CAST(_s{i} AS DOUBLE) * 100.0, _total) AS pct_ref_{suffix}"
                                      for i, (_, suffix) in enumerate(sources)])


def timing_mix(timing_rows: DataFrame, grain: list[str]) -> DataFrame:
    """Total, out-of-hours and weekend percentages per cell; null shares when the total is 0."""
    cells = timing_rows.groupBy(*grain).agg(
        F.expr("sum(NumberOfAttendances)").alias("total"),
        F.expr("coalesce(sum(CASE WHEN InOut = 'Out of Hours' THEN NumberOfAttendances END), 0)").alias("_ooh"),
        F.expr("coalesce(sum(CASE WHEN Week = 'Weekend' THEN NumberOfAttendances END), 0)").alias("_wkd"))
    return cells.select(*grain, "total", pct("_ooh", "total").alias("oohours_pct"),
                        pct("_wkd", "total").alias("weekend_pct"))


def referral_mix_board_job(spark: SparkSession, root: str) -> DataFrame:
    return referral_mix(Extracts.of(spark, root).referral_rows(), BOARD_GRAIN)


def referral_mix_site_job(spark: SparkSession, root: str) -> DataFrame:
    return referral_mix(Extracts.of(spark, root).referral_rows(), SITE_GRAIN)


def timing_mix_board_job(spark: SparkSession, root: str) -> DataFrame:
    return timing_mix(Extracts.of(spark, root).timing_rows(), TIMING_BOARD_GRAIN)


def timing_mix_site_job(spark: SparkSession, root: str) -> DataFrame:
    return timing_mix(Extracts.of(spark, root).timing_rows(), TIMING_SITE_GRAIN)


# ---------------------------------------------------------------- reference SQL

def _referral_mix_sql(grain: list[str]) -> str:
    keys = ", ".join(grain)
    shares = ", ".join(
        f"100.0 * coalesce(sum(NumberOfAttendances) FILTER (WHERE Referral = '{label}'), 0) "
        f"/ NULLIF(sum(NumberOfAttendances), 0) AS pct_ref_{suffix}"
        for label, suffix in REFERRAL_SOURCES)
    return (f"SELECT {keys}, {shares} FROM (SELECT Month, HBT, TreatmentLocation, DepartmentType, "
            f"{AGE_SQL} AS Age, {recode_sql('Referral')} AS Referral, NumberOfAttendances "
            f"FROM (SELECT DISTINCT * FROM ae_referrals)) WHERE Age IS NOT NULL GROUP BY {keys}")


def _timing_mix_sql(grain: list[str]) -> str:
    keys = ", ".join(grain)
    return (f"SELECT {keys}, CAST(sum(NumberOfAttendances) AS BIGINT) AS total, "
            f"100.0 * coalesce(sum(NumberOfAttendances) FILTER (WHERE InOut = 'Out of Hours'), 0) "
            f"/ NULLIF(sum(NumberOfAttendances), 0) AS oohours_pct, "
            f"100.0 * coalesce(sum(NumberOfAttendances) FILTER (WHERE Week = 'Weekend'), 0) "
            f"/ NULLIF(sum(NumberOfAttendances), 0) AS weekend_pct "
            f"FROM (SELECT DISTINCT * FROM ae_timing) GROUP BY {keys}")


REFERRAL_MIX_BOARD_SQL = _referral_mix_sql(BOARD_GRAIN)
REFERRAL_MIX_SITE_SQL = _referral_mix_sql(SITE_GRAIN)
TIMING_MIX_BOARD_SQL = _timing_mix_sql(TIMING_BOARD_GRAIN)
TIMING_MIX_SITE_SQL = _timing_mix_sql(TIMING_SITE_GRAIN)
