"""Lasting site ids, shared by the models on different tables.

A registry is a folder of id tables (site_id, TreatmentLocation), one written by each
load that met new sites.  A load reads the stored ids and adds ids for new sites only,
numbered after the greatest one, so an id never changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edrates.operators.ids import row_numbers
from edrates.plans.catalog import Extracts
from edrates.session import new_output_dir

_IDS = "site_id long, TreatmentLocation string"
MONTHLY = ("ae_referrals", "ae_discharges", "ae_timing")


def site_months(x: Extracts) -> DataFrame:
    """First and last month in which each site reports in any extract."""
    reports = [x.raw(name).select("TreatmentLocation", "Month") for name in MONTHLY]
    reports.append(x.raw("ae_weekly").select("TreatmentLocation", F.floor(F.col("WeekEndingDate") / 100).cast("int").alias("Month")))
    return (reduce(DataFrame.unionByName, reports).where("TreatmentLocation is not null").groupBy("TreatmentLocation")
            .agg(F.min("Month").alias("first_month"), F.max("Month").alias("last_month")))


def stored_ids(spark: SparkSession, registry: str, loads: int) -> DataFrame:
    """The ids that the first ``loads`` loads have stored in ``registry``."""
    tables = [spark.read.schema(_IDS).parquet(f"{registry}/load-{k}") for k in range(loads)]
    return reduce(DataFrame.unionByName, tables, spark.createDataFrame([], _IDS))


def register_sites(registry: str, loads: int, sites: DataFrame) -> DataFrame:
    """Store ids for those of ``sites`` (TreatmentLocation, first_month) that have none; returns all ids.

    New sites are numbered by first month, then by code.
    """
    known = stored_ids(sites.sparkSession, registry, loads)
    greatest = known.agg(F.max("site_id")).first()[0] or 0
    new = row_numbers(sites.join(known, "TreatmentLocation", "left_anti"), ["first_month", "TreatmentLocation"], "site_id")
    new.select((F.col("site_id") + greatest).alias("site_id"), "TreatmentLocation").write.parquet(f"{registry}/load-{loads}")
    return stored_ids(sites.sparkSession, registry, loads + 1)


def with_site_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """``df`` with the lasting ``site_id`` of its ``TreatmentLocation``, null for sites without one."""
    return df.join(ids.select("TreatmentLocation", "site_id"), "TreatmentLocation", "left")


def site_registry(x: Extracts) -> DataFrame:
    """Every reporting site with its lasting id, months, name, and whether the site list has it.

    The history up to the last month is loaded first, then the last month, as a monthly
    release would be.
    """
    sites = site_months(x).checkpoint(eager=True)
    registry, newest = new_output_dir(x.spark, "site-registry"), sites.agg(F.max("last_month")).first()[0]
    register_sites(registry, 0, sites.where(F.col("first_month") < F.lit(newest)))
    ids = register_sites(registry, 1, sites)
    names = x.raw("ae_sites").groupBy(F.col("TreatmentLocationCode").alias("TreatmentLocation")).agg(
        F.min("TreatmentLocationName").alias("site_name"), F.lit(True).alias("listed"))
    return with_site_ids(sites, ids).join(names, "TreatmentLocation", "left").select(
        "site_id", "TreatmentLocation", "first_month", "last_month", "site_name", F.coalesce("listed", F.lit(False)).alias("listed"))


def site_registry_job(spark: SparkSession, root: str) -> DataFrame:
    return site_registry(Extracts.of(spark, root))


# ---------------------------------------------------------------- reference SQL

SITE_REGISTRY_SQL = """
WITH r AS (SELECT TreatmentLocation, Month FROM ae_referrals UNION ALL SELECT TreatmentLocation, Month FROM ae_discharges
           UNION ALL SELECT TreatmentLocation, Month FROM ae_timing
           UNION ALL SELECT TreatmentLocation, CAST(WeekEndingDate // 100 AS INT) FROM ae_weekly),
s AS (SELECT TreatmentLocation, min(Month) AS first_month, max(Month) AS last_month FROM r
      WHERE TreatmentLocation IS NOT NULL GROUP BY 1),
n AS (SELECT TreatmentLocationCode AS code, min(TreatmentLocationName) AS site_name FROM ae_sites GROUP BY 1)
SELECT row_number() OVER (ORDER BY first_month NULLS LAST, TreatmentLocation) AS site_id, TreatmentLocation,
       first_month, last_month, site_name, n.code IS NOT NULL AS listed
FROM s LEFT JOIN n ON s.TreatmentLocation = n.code
"""
