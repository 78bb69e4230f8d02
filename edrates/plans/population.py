"""Population denominators from single-year zone population.

The zone table has one column per year of age.  Bands are summed first (six
numbers per row) and only then unpivoted, so the reshape emits 6 rows per input
row rather than 91.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edrates.functions import pct, trim_space
from edrates.plans.catalog import Extracts
from edrates.plans.sql_common import ZONE_BANDS_CTE
from edrates.schemas import (AGE_BAND_LOWER, AGE_BANDS, BOARD_AREA_TYPE, NATIONAL_ZONE,
                             SEXES, SINGLE_YEAR_AGE_COLUMNS)


def band_sums() -> list[Column]:
    """One expression per age band: the sum of its single-year columns, nulls as 0."""
    out = []
    bounds = AGE_BAND_LOWER + [len(SINGLE_YEAR_AGE_COLUMNS)]
    for i, label in enumerate(AGE_BANDS):
        cols = SINGLE_YEAR_AGE_COLUMNS[bounds[i]:bounds[i + 1]]
        out.append(F.expr(" + ".join(f"coalesce({c}, 0)" for c in cols)).alias(f"band{i}"))
    return out


def zone_population_bands(raw_population: DataFrame) -> DataFrame:
    """Population by zone, year, sex (Male/Female) and age band.

    National total rows are dropped, sex spellings are trimmed, and rows that
    trim to the same zone, year and sex are summed.  Every kept zone, year and
    sex gets all six bands, zero bands included.
    """
    banded = (raw_population
              .where(F.col("DataZone") != NATIONAL_ZONE)
              .withColumn("Sex", trim_space("Sex"))
              .where(F.col("Sex").isin(SEXES))
              .select("DataZone", "Year", "Sex", *band_sums())
              .groupBy("DataZone", "Year", "Sex")
              .agg(*[F.sum(f"band{i}").alias(f"band{i}") for i in range(len(AGE_BANDS))]))
    pairs = F.array(*[F.struct(F.lit(label).alias("Age"), F.col(f"band{i}").alias("population"))
                      for i, label in enumerate(AGE_BANDS)])
    return banded.select("DataZone", "Year", "Sex", F.inline(pairs))


def latest_year(raw_population: DataFrame) -> Column:
    """The greatest population year of the whole table, as a scalar subquery."""
    return raw_population.select(F.max("Year")).scalar()


def joint_population(bands: DataFrame, lookup: DataFrame) -> DataFrame:
    """Population by board, quintile, age band, sex and year.

    Zones without a lookup row form the group with null board and quintile.
    """
    zones = lookup.select("DataZone", "HB",
                          F.col("SIMD2020V2CountryQuintile").alias("Quintile"))
    return (bands.join(zones, "DataZone", "left")
            .groupBy("HB", "Quintile", "Age", "Sex", "Year")
            .agg(F.sum("population").alias("population")))


def board_population(bands: DataFrame, lookup: DataFrame, year: Column) -> DataFrame:
    """Population by board, sex and band in one year (usually the latest)."""
    zones = lookup.select("DataZone", "HB")
    return (bands.where(F.col("Year") == year).join(zones, "DataZone", "left")
            .groupBy("HB", "Sex", "Age").agg(F.sum("population").alias("population")))


def population_structure(bands: DataFrame, year: Column) -> DataFrame:
    """National population by band and sex in one year, with its share of the year's total."""
    by_cell = (bands.where(F.col("Year") == year).groupBy("Age", "Sex")
               .agg(F.sum("population").alias("population")))
    grand = by_cell.select(F.sum("population")).scalar()
    return by_cell.select("Age", "Sex", "population", pct("population", grand).alias("pct"))


def board_density(area_density: DataFrame) -> DataFrame:
    """Board rows of the area table: code, name, population, area and density."""
    return (area_density.where(F.col("AreaType") == BOARD_AREA_TYPE)
            .select(F.col("AreaCode").alias("HBT"), F.col("AreaName").alias("HBName"),
                    F.col("EstimatedPopulation").alias("population"),
                    F.col("AreaSqKm").alias("area_km2"),
                    F.col("PopulationDensity").alias("density")))


# ---------------------------------------------------------------- jobs

def zone_population_bands_job(spark: SparkSession, root: str) -> DataFrame:
    """Band the zone population and write the population table."""
    from edrates.plans.clean import _write_and_read
    bands = zone_population_bands(Extracts.of(spark, root).raw("zone_population"))
    return _write_and_read(spark, bands, "zone_population_bands")


def joint_population_job(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts.of(spark, root)
    return joint_population(zone_population_bands(x.raw("zone_population")),
                            x.raw("zone_lookup"))


def board_population_job(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts.of(spark, root)
    raw = x.raw("zone_population")
    return board_population(zone_population_bands(raw), x.raw("zone_lookup"), latest_year(raw))


def population_structure_job(spark: SparkSession, root: str) -> DataFrame:
    raw = Extracts.of(spark, root).raw("zone_population")
    return population_structure(zone_population_bands(raw), latest_year(raw))


def board_density_job(spark: SparkSession, root: str) -> DataFrame:
    return board_density(Extracts.of(spark, root).raw("area_density"))


# ---------------------------------------------------------------- reference SQL

ZONE_POPULATION_BANDS_SQL = f"WITH {ZONE_BANDS_CTE} SELECT * FROM zone_bands"

JOINT_POPULATION_SQL = f"""
WITH {ZONE_BANDS_CTE}
SELECT l.HB, l.SIMD2020V2CountryQuintile AS Quintile, b.Age, b.Sex, b.Year,
       CAST(sum(b.population) AS BIGINT) AS population
FROM zone_bands b LEFT JOIN zone_lookup l USING (DataZone)
GROUP BY ALL
"""

BOARD_POPULATION_SQL = f"""
WITH {ZONE_BANDS_CTE}
SELECT l.HB, b.Sex, b.Age, CAST(sum(b.population) AS BIGINT) AS population
FROM zone_bands b LEFT JOIN zone_lookup l USING (DataZone)
WHERE b.Year = (SELECT max(Year) FROM zone_population)
GROUP BY ALL
"""

POPULATION_STRUCTURE_SQL = f"""
WITH {ZONE_BANDS_CTE},
c AS (SELECT Age, Sex, CAST(sum(population) AS BIGINT) AS population FROM zone_bands
      WHERE Year = (SELECT max(Year) FROM zone_population) GROUP BY ALL)
SELECT Age, Sex, population, 100.0 * population / NULLIF((SELECT sum(population) FROM c), 0) AS pct
FROM c
"""

BOARD_DENSITY_SQL = f"""
SELECT AreaCode AS HBT, AreaName AS HBName, EstimatedPopulation AS population,
       AreaSqKm AS area_km2, PopulationDensity AS density
FROM area_density WHERE AreaType = '{BOARD_AREA_TYPE}'
"""
