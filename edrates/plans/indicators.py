"""Area deprivation indicators aggregated from zones to boards.

Two stages, as the indicators are published: zones to board and quintile
(weighted by zone population), then quintiles to board (weighted by quintile
population).  With null indicator values the two stages do not equal a single
zone-to-board mean, so both are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edrates.functions import total, weighted_mean
from edrates.plans.catalog import Extracts
from edrates.schemas import INDICATOR_COUNT_COLUMNS, INDICATOR_MEAN_COLUMNS

#: Indicators carried to board level.
BOARD_INDICATORS = ["Income_rate", "Employment_rate", "crime_rate", "ALCOHOL", "DRUG",
                    "EMERG", "drive_GP"]


def area_indicators(zone_indicators: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per board and quintile: population sums, zone count, count sums, weighted means.

    Zones without a lookup row fall in the group with null board and quintile.
    """
    zones = lookup.select(F.col("DataZone").alias("Data_Zone"), "HB",
                          F.col("SIMD2020V2CountryQuintile").alias("Quintile"))
    w = "Total_population"
    return (zone_indicators.join(zones, "Data_Zone", "left")
            .groupBy("HB", "Quintile")
            .agg(total("Total_population").cast("double").alias("quintile_population"),
                 total("Working_age_population").cast("double")
                 .alias("quintile_working_age_population"),
                 F.count_distinct("Data_Zone").alias("n_data_zones"),
                 *[total(c).cast("double").alias(c) for c in INDICATOR_COUNT_COLUMNS],
                 *[weighted_mean(c, w).alias(c) for c in INDICATOR_MEAN_COLUMNS]))


def board_indicators(area: DataFrame, indicators: list[str] | None = None) -> DataFrame:
    """Per board: quintile indicators weighted by quintile population, and board population."""
    cols = indicators or BOARD_INDICATORS
    w = "quintile_population"
    return area.groupBy("HB").agg(
        *[weighted_mean(c, w).alias(c) for c in cols],
        total("quintile_population").cast("double").alias("total_population"))


def area_indicators_job(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts.of(spark, root)
    return area_indicators(x.raw("zone_indicators"), x.raw("zone_lookup"))


def board_indicators_job(spark: SparkSession, root: str) -> DataFrame:
    return board_indicators(area_indicators_job(spark, root))


# ---------------------------------------------------------------- reference SQL

def _wmean_sql(x: str, w: str) -> str:
    return (f"CASE WHEN count(*) FILTER (WHERE {x} IS NOT NULL AND {w} IS NULL) > 0 THEN NULL "
            f"ELSE sum({x} * {w}) FILTER (WHERE {x} IS NOT NULL) / "
            f"NULLIF(sum({w}) FILTER (WHERE {x} IS NOT NULL), 0) END")


AREA_INDICATORS_CTE = (
    "area AS (SELECT l.HB, l.SIMD2020V2CountryQuintile AS Quintile, "
    "CAST(coalesce(sum(z.Total_population), 0) AS DOUBLE) AS quintile_population, "
    "CAST(coalesce(sum(z.Working_age_population), 0) AS DOUBLE) AS quintile_working_age_population, "
    "count(DISTINCT z.Data_Zone) AS n_data_zones, "
    + ", ".join(f"CAST(coalesce(sum(z.{c}), 0) AS DOUBLE) AS {c}" for c in INDICATOR_COUNT_COLUMNS)
    + ", "
    + ", ".join(f"{_wmean_sql('z.' + c, 'z.Total_population')} AS {c}"
                for c in INDICATOR_MEAN_COLUMNS)
    + " FROM zone_indicators z LEFT JOIN zone_lookup l ON z.Data_Zone = l.DataZone "
      "GROUP BY l.HB, l.SIMD2020V2CountryQuintile)")

BOARD_INDICATORS_CTE = (
    AREA_INDICATORS_CTE + ", board_ind AS (SELECT HB, "
    + ", ".join(f"{_wmean_sql(c, 'quintile_population')} AS {c}" for c in BOARD_INDICATORS)
    + ", CAST(coalesce(sum(quintile_population), 0) AS DOUBLE) AS total_population "
      "FROM area GROUP BY HB)")

AREA_INDICATORS_SQL = f"WITH {AREA_INDICATORS_CTE} SELECT * FROM area"
BOARD_INDICATORS_SQL = f"WITH {BOARD_INDICATORS_CTE} SELECT * FROM board_ind"
