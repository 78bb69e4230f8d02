"""Descriptive queries over the monthly demographic attendance extract.

All start from de-duplicated rows with ages restricted to the six bands.
Splits that a report shows side by side ('All' and each sex, say) are
produced by exploding each row into its split labels and aggregating once,
instead of one scan and aggregation per split followed by a union.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edrates.functions import band_order, month_start, pct
from edrates.operators.joins import capped_year
from edrates.operators.loess import loess_sql, loess_trend
from edrates.operators.stats import histogram
from edrates.plans.catalog import Extracts
from edrates.plans.population import latest_year, zone_population_bands
from edrates.plans.sql_common import AGE_SQL, ZONE_BANDS_CTE, month_date_sql
from edrates.schemas import QUINTILES, SEXES

N = "NumberOfAttendances"


def _labels(*pairs: Column) -> Column:
    """Explode helper: the non-null labels among ``pairs`` (each a Column or null)."""
    return F.explode(F.array_compact(F.array(*pairs)))


def seasonal_totals(rows: DataFrame) -> DataFrame:
    """Attendances by calendar year, month number and sex group ('All', 'Male', 'Female')."""
    d = month_start("Month")
    sex = F.when(F.col("Sex").isin(SEXES), F.col("Sex"))
    return (rows.select(F.year(d).alias("year"), F.month(d).alias("m_num"), N,
                        _labels(F.lit("All"), sex).alias("sex_group"))
            .groupBy("year", "m_num", "sex_group").agg(F.sum(N).alias("attendances")))


def monthly_trend(rows: DataFrame) -> DataFrame:
    """National attendances per month with a loess trend at each month."""
    monthly = rows.groupBy(month_start("Month").alias("m_date")).agg(F.sum(N).alias("attendances"))
    origin = monthly.select(F.min("m_date")).scalar()
    monthly = monthly.withColumn("_x", F.datediff("m_date", origin).cast("double"))
    return loess_trend(monthly.withColumn("_y", F.col("attendances").cast("double")),
                       [], "_x", "_y").select("m_date", "attendances", "trend")


def totals_by_sex(rows: DataFrame) -> DataFrame:
    """Attendances of males and females and each one's share of the two-sex total."""
    by_sex = rows.where(F.col("Sex").isin(SEXES)).groupBy("Sex").agg(F.sum(N).alias("attendances"))
    grand = by_sex.select(F.sum("attendances")).scalar()
    return by_sex.select("Sex", "attendances", pct("attendances", grand).alias("pct"))


def totals_by_deprivation(rows: DataFrame) -> DataFrame:
    """Attendances by quintile: overall, by department type and by sex."""
    split = _labels(
        F.struct(F.lit("none").alias("split"), F.lit("All").alias("split_value")),
        F.struct(F.lit("department").alias("split"), F.col("DepartmentType").alias("split_value")),
        F.when(F.col("Sex").isin(SEXES),
               F.struct(F.lit("sex").alias("split"), F.col("Sex").alias("split_value"))))
    return (rows.where(F.col("Deprivation").isin(QUINTILES))
            .select("Deprivation", N, split.alias("_s"))
            .groupBy("Deprivation", "_s.split", "_s.split_value")
            .agg(F.sum(N).alias("attendances")))


def totals_by_age(rows: DataFrame) -> DataFrame:
    """Attendances by age band, for all sexes and for males and females."""
    sex = F.when(F.col("Sex").isin(SEXES), F.col("Sex"))
    return (rows.where(F.col("Age").isNotNull())
            .select("Age", N, _labels(F.lit("All"), sex).alias("sex_group"))
            .groupBy("Age", "sex_group").agg(F.sum(N).alias("attendances"))
            .select("Age", band_order("Age").alias("age_order"), "sex_group", "attendances"))


def deprivation_mix_by_age(rows: DataFrame) -> DataFrame:
    """Each quintile's share of the attendances of its age band."""
    cells = (rows.where(F.col("Age").isNotNull() & F.col("Deprivation").isin(QUINTILES))
             .groupBy("Age", "Deprivation").agg(F.sum(N).alias("attendances")))
    bands = cells.groupBy("Age").agg(F.sum("attendances").alias("_band"))
    return cells.join(bands, "Age").select("Age", "Deprivation", "attendances",
                                           pct("attendances", "_band").alias("pct"))


def cell_count_distribution(rows: DataFrame, bins: int = 50) -> DataFrame:
    """Zero-cell count and ``bins``-bin histograms of cell counts on linear and log10 scales.

    Bin 0 of each scale carries the number of cells equal to 0 in ``count``.
    """
    v = rows.select(F.col(N).alias("v"))
    n_zero = v.select(F.count_if(F.col("v") == 0)).scalar()
    out = None
    for scale, expr in (("linear", F.col("v").cast("double")),
                        ("log10", F.when(F.col("v") > 0, F.log10(F.col("v"))))):
        h = histogram(v.select(expr.alias("x")), "x", bins).select(
            F.lit(scale).alias("scale"), "bin", "centre", "count")
        zero = v.limit(1).select(F.lit(scale).alias("scale"), F.lit(0).alias("bin"),
                                 F.lit(None).cast("double").alias("centre"),
                                 n_zero.alias("count"))
        part = h.unionByName(zero)
        out = part if out is None else out.unionByName(part)
    return out


def yearly_rates(attendance: DataFrame, population: DataFrame, keys: list[str],
                 latest: Column) -> DataFrame:
    """Annual rate per 1,000 per ``keys`` and year, joining population on the capped year."""
    att = attendance.withColumn("_pop_year", capped_year(F.col("year"), latest))
    pop = population.withColumnRenamed("Year", "_pop_year")
    joined = att.join(pop, keys + ["_pop_year"], "left")
    return joined.withColumn("rate", F.try_divide(F.col("attendances") * 1000.0,
                                                  F.col("population")))


def age_sex_rates(rows: DataFrame, bands: DataFrame, latest: Column) -> DataFrame:
    """Annual attendances per 1,000 by age band and sex, averaged over years."""
    att = (rows.where(F.col("Age").isNotNull() & F.col("Sex").isin(SEXES))
           .groupBy(F.year(month_start("Month")).alias("year"), "Age", "Sex")
           .agg(F.sum(N).alias("attendances")))
    pop = bands.groupBy("Year", "Age", "Sex").agg(F.sum("population").alias("population"))
    rates = yearly_rates(att, pop, ["Age", "Sex"], latest)
    return rates.groupBy("Age", "Sex").agg(F.avg("rate").alias("mean_rate"),
                                           F.count("rate").alias("n_years"))


def board_rates(rows: DataFrame, bands: DataFrame, lookup: DataFrame, boards: DataFrame,
                latest: Column) -> DataFrame:
    """Annual attendances per 1,000 residents by board of treatment, averaged over years."""
    att = (rows.groupBy(F.year(month_start("Month")).alias("year"), "HBT")
           .agg(F.sum(N).alias("attendances")))
    pop = (bands.join(lookup.select("DataZone", F.col("HB").alias("HBT")), "DataZone")
           .groupBy("Year", "HBT").agg(F.sum("population").alias("population")))
    rates = yearly_rates(att, pop, ["HBT"], latest)
    means = rates.groupBy("HBT").agg(F.avg("rate").alias("mean_rate"))
    return means.join(boards.select("HBT", "HBName", "density"), "HBT", "left").select(
        "HBT", "HBName", "density", "mean_rate")


# ---------------------------------------------------------------- jobs

def seasonal_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return seasonal_totals(Extracts.of(spark, root).demographic_rows())


def monthly_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_trend(Extracts.of(spark, root).demographic_rows())


def totals_by_sex_job(spark: SparkSession, root: str) -> DataFrame:
    return totals_by_sex(Extracts.of(spark, root).demographic_rows())


def totals_by_deprivation_job(spark: SparkSession, root: str) -> DataFrame:
    return totals_by_deprivation(Extracts.of(spark, root).demographic_rows())


def totals_by_age_job(spark: SparkSession, root: str) -> DataFrame:
    return totals_by_age(Extracts.of(spark, root).demographic_rows())


def deprivation_mix_by_age_job(spark: SparkSession, root: str) -> DataFrame:
    return deprivation_mix_by_age(Extracts.of(spark, root).demographic_rows())


def cell_count_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return cell_count_distribution(Extracts.of(spark, root).demographic_rows())


def age_sex_rates_job(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts.of(spark, root)
    raw = x.raw("zone_population")
    return age_sex_rates(x.demographic_rows(), zone_population_bands(raw), latest_year(raw))


def board_rates_job(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts.of(spark, root)
    raw = x.raw("zone_population")
    return board_rates(x.demographic_rows(), zone_population_bands(raw), x.raw("zone_lookup"),
                       x.board_names(), latest_year(raw))


# ---------------------------------------------------------------- reference SQL

DEMO_ROWS_CTE = (f"demo AS (SELECT Month, HBT, DepartmentType, {AGE_SQL} AS Age, Sex, Deprivation, "
                 f"NumberOfAttendances, {month_date_sql()} AS m_date "
                 f"FROM (SELECT DISTINCT * FROM ae_demographics))")

SEASONAL_TOTALS_SQL = f"""
WITH {DEMO_ROWS_CTE}
SELECT CAST(year(m_date) AS INT) AS year, CAST(month(m_date) AS INT) AS m_num, 'All' AS sex_group,
       CAST(sum(NumberOfAttendances) AS BIGINT) AS attendances FROM demo GROUP BY 1, 2
UNION ALL
SELECT CAST(year(m_date) AS INT), CAST(month(m_date) AS INT), Sex,
       CAST(sum(NumberOfAttendances) AS BIGINT) FROM demo WHERE Sex IN ('Male', 'Female') GROUP BY 1, 2, 3
"""

MONTHLY_TREND_SQL = f"""
WITH {DEMO_ROWS_CTE},
m AS (SELECT m_date, CAST(sum(NumberOfAttendances) AS BIGINT) AS attendances FROM demo GROUP BY m_date),
s AS (SELECT 0 AS g, m_date, CAST(date_diff('day', (SELECT min(m_date) FROM m), m_date) AS DOUBLE) AS x,
             CAST(attendances AS DOUBLE) AS y, attendances FROM m),
{loess_sql('s', None)}
SELECT s.m_date, s.attendances, f.trend FROM s LEFT JOIN lo_fit f ON f.g = s.g AND f.x0 = s.x
"""

TOTALS_BY_SEX_SQL = f"""
WITH {DEMO_ROWS_CTE},
c AS (SELECT Sex, CAST(sum(NumberOfAttendances) AS BIGINT) AS attendances FROM demo
      WHERE Sex IN ('Male', 'Female') GROUP BY Sex)
SELECT Sex, attendances, 100.0 * attendances / (SELECT sum(attendances) FROM c) AS pct FROM c
"""

TOTALS_BY_DEPRIVATION_SQL = f"""
WITH {DEMO_ROWS_CTE}, q AS (SELECT * FROM demo WHERE Deprivation IN (1, 2, 3, 4, 5))
SELECT Deprivation, 'none' AS split, 'All' AS split_value, CAST(sum(NumberOfAttendances) AS BIGINT) AS attendances FROM q GROUP BY 1
UNION ALL SELECT Deprivation, 'department', DepartmentType, CAST(sum(NumberOfAttendances) AS BIGINT) FROM q GROUP BY 1, 3
UNION ALL SELECT Deprivation, 'sex', Sex, CAST(sum(NumberOfAttendances) AS BIGINT) FROM q WHERE Sex IN ('Male', 'Female') GROUP BY 1, 3
"""

TOTALS_BY_AGE_SQL = f"""
WITH {DEMO_ROWS_CTE}, a AS (SELECT * FROM demo WHERE Age IS NOT NULL),
c AS (SELECT Age, 'All' AS sex_group, CAST(sum(NumberOfAttendances) AS BIGINT) AS attendances FROM a GROUP BY 1
      UNION ALL SELECT Age, Sex, CAST(sum(NumberOfAttendances) AS BIGINT) FROM a WHERE Sex IN ('Male', 'Female') GROUP BY 1, 2)
SELECT Age, CAST(list_position(['Under 18', '18-24', '25-39', '40-64', '65-74', '75 plus'], Age) AS INT) AS age_order,
       sex_group, attendances FROM c
"""

DEPRIVATION_MIX_BY_AGE_SQL = f"""
WITH {DEMO_ROWS_CTE},
c AS (SELECT Age, Deprivation, CAST(sum(NumberOfAttendances) AS BIGINT) AS attendances FROM demo
      WHERE Age IS NOT NULL AND Deprivation IN (1, 2, 3, 4, 5) GROUP BY 1, 2)
SELECT Age, Deprivation, attendances, 100.0 * attendances / sum(attendances) OVER (PARTITION BY Age) AS pct FROM c
"""


def _hist_sql(scale: str, expr: str) -> str:
    return f"""
SELECT '{scale}' AS scale, b.bin, r.a + (b.bin - 1) * r.w AS centre, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM (SELECT min(x) AS a, (max(x) - min(x)) / 49.0 AS w FROM (SELECT {expr} AS x FROM demo) WHERE x IS NOT NULL) r,
     (SELECT unnest(range(1, 51)) AS bin) b
LEFT JOIN (SELECT CASE WHEN r2.w = 0 THEN 1 ELSE CAST(least(greatest(ceil((x - r2.a) / r2.w + 0.5), 1), 50) AS INT) END AS bin,
                  count(*) AS n
           FROM (SELECT {expr} AS x FROM demo) v,
                (SELECT min(x) AS a, (max(x) - min(x)) / 49.0 AS w FROM (SELECT {expr} AS x FROM demo) WHERE x IS NOT NULL) r2
           WHERE x IS NOT NULL GROUP BY 1) c ON c.bin = b.bin"""


CELL_COUNT_DISTRIBUTION_SQL = f"""
WITH {DEMO_ROWS_CTE}
{_hist_sql('linear', 'CAST(NumberOfAttendances AS DOUBLE)')}
UNION ALL {_hist_sql('log10', 'CASE WHEN NumberOfAttendances > 0 THEN log10(NumberOfAttendances) END')}
UNION ALL SELECT s.scale, 0, NULL, (SELECT count(*) FROM demo WHERE NumberOfAttendances = 0)
          FROM (VALUES ('linear'), ('log10')) s(scale)
"""

AGE_SEX_RATES_SQL = f"""
WITH {DEMO_ROWS_CTE}, {ZONE_BANDS_CTE},
att AS (SELECT year(m_date) AS year, Age, Sex, sum(NumberOfAttendances) AS attendances FROM demo
        WHERE Age IS NOT NULL AND Sex IN ('Male', 'Female') GROUP BY 1, 2, 3),
pop AS (SELECT Year, Age, Sex, sum(population) AS population FROM zone_bands GROUP BY 1, 2, 3),
r AS (SELECT a.Age, a.Sex, 1000.0 * a.attendances / NULLIF(p.population, 0) AS rate
      FROM att a LEFT JOIN pop p ON p.Age = a.Age AND p.Sex = a.Sex
           AND p.Year = least(a.year, (SELECT max(Year) FROM zone_population)))
SELECT Age, Sex, avg(rate) AS mean_rate, count(rate) AS n_years FROM r GROUP BY 1, 2
"""

BOARD_RATES_SQL = f"""
WITH {DEMO_ROWS_CTE}, {ZONE_BANDS_CTE},
att AS (SELECT year(m_date) AS year, HBT, sum(NumberOfAttendances) AS attendances FROM demo GROUP BY 1, 2),
pop AS (SELECT b.Year, l.HB, sum(b.population) AS population FROM zone_bands b
        JOIN zone_lookup l USING (DataZone) GROUP BY 1, 2),
r AS (SELECT a.HBT, 1000.0 * a.attendances / NULLIF(p.population, 0) AS rate
      FROM att a LEFT JOIN pop p ON p.HB = a.HBT AND p.Year = least(a.year, (SELECT max(Year) FROM zone_population))),
m AS (SELECT HBT, avg(rate) AS mean_rate FROM r GROUP BY HBT)
SELECT m.HBT, d.AreaName AS HBName, d.PopulationDensity AS density, m.mean_rate
FROM m LEFT JOIN area_density d ON d.AreaType = 'Health board' AND d.AreaCode = m.HBT
"""
