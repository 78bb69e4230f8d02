"""Descriptive queries over the 12-month repeat-attendance snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edrates.functions import pct
from edrates.plans.catalog import Extracts
from edrates.plans.clean import FREQUENCY_OUT
from edrates.plans.model_tables import FREQUENT_CELLS_CTE, frequent_table
from edrates.schemas import FREQUENCY_BUCKETS, QUINTILES, SEXES

CELL_KEY = ["YearEnd", "HBT", "DepartmentType", "Age", "Sex", "Deprivation"]


def frequency_long(freq: DataFrame) -> DataFrame:
    """One row per snapshot cell and frequency level '1' .. '5+' with its patient count."""
    levels = F.array(*[F.struct(F.lit(level).alias("attendance_freq"),
                                F.lit(i).alias("freq_order"), F.col(dst).alias("n_patients"))
                       for i, ((_, level), (_, dst)) in
                       enumerate(zip(FREQUENCY_BUCKETS, FREQUENCY_OUT), start=1)])
    return freq.select(*CELL_KEY, F.inline(levels))


def frequency_distribution(freq_long: DataFrame) -> DataFrame:
    """Patients per frequency level nationally, with shares overall and for known ages."""
    n = F.col("n_patients")
    agg = freq_long.groupBy("attendance_freq").agg(
        F.sum(n).alias("n_patients"),
        F.coalesce(F.sum(F.when(F.col("Age").isNotNull(), n)), F.lit(0)).alias("n_known"))
    tot = agg.select(F.sum("n_patients")).scalar()
    known = agg.select(F.sum("n_known")).scalar()
    return agg.select("attendance_freq", "n_patients", pct("n_patients", tot).alias("pct_all"),
                      "n_known", pct("n_known", known).alias("pct_known"))


def frequency_mix(freq_long: DataFrame) -> DataFrame:
    """Share of patients in each frequency level within each quintile and each age band."""
    groups = F.explode(F.array_compact(F.array(
        F.when(F.col("Deprivation").isin(QUINTILES), F.struct(
            F.lit("quintile").alias("by"), F.col("Deprivation").cast("string").alias("group_value"))),
        F.when(F.col("Age").isNotNull(), F.struct(
            F.lit("age").alias("by"), F.col("Age").alias("group_value"))))))
    agg = (freq_long.select("attendance_freq", "n_patients", groups.alias("_g"))
           .groupBy("_g.by", "_g.group_value", "attendance_freq")
           .agg(F.sum("n_patients").alias("n_patients")))
    tot = agg.groupBy("by", "group_value").agg(F.sum("n_patients").alias("_t"))
    return agg.join(tot, ["by", "group_value"]).select(
        "by", "group_value", "attendance_freq", "n_patients", pct("n_patients", "_t").alias("pct"))


def frequent_rate_by_group(freq: DataFrame) -> DataFrame:
    """Percentage of patients with five or more attendances by quintile, age band and sex."""
    groups = F.explode(F.array_compact(F.array(
        F.when(F.col("Deprivation").isin(QUINTILES), F.struct(
            F.lit("quintile").alias("by"), F.col("Deprivation").cast("string").alias("group_value"))),
        F.struct(F.lit("age").alias("by"), F.col("Age").alias("group_value")),
        F.when(F.col("Sex").isin(SEXES), F.struct(
            F.lit("sex").alias("by"), F.col("Sex").alias("group_value"))))))
    agg = (freq.where(F.col("Age").isNotNull())
           .select("five_plus", "total_patients", groups.alias("_g"))
           .groupBy("_g.by", "_g.group_value")
           .agg(F.sum("five_plus").alias("frequent"), F.sum("total_patients").alias("total")))
    return agg.withColumn("pct", pct("frequent", "total"))


def frequent_rate_overall(table: DataFrame) -> DataFrame:
    """Snapshot period, model-table rows, patients and the 5+ and 2+ percentages."""
    return table.agg(F.min("YearEnd").alias("year_end"), F.count(F.lit(1)).alias("n_rows"),
                     F.sum("total_patients").alias("patients"),
                     pct(F.sum("frequent"), F.sum("total_patients")).alias("pct_5plus"),
                     pct(F.sum("repeat_att"), F.sum("total_patients")).alias("pct_2plus"))


def frequency_long_job(spark: SparkSession, root: str) -> DataFrame:
    return frequency_long(Extracts.of(spark, root).frequency())


def frequency_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return frequency_distribution(frequency_long(Extracts.of(spark, root).frequency()))


def frequency_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return frequency_mix(frequency_long(Extracts.of(spark, root).frequency()))


def frequent_rate_by_group_job(spark: SparkSession, root: str) -> DataFrame:
    return frequent_rate_by_group(Extracts.of(spark, root).frequency())


def frequent_rate_overall_job(spark: SparkSession, root: str) -> DataFrame:
    return frequent_rate_overall(frequent_table(Extracts.of(spark, root).frequency()))


# ---------------------------------------------------------------- reference SQL

_LONG_CTE = FREQUENT_CELLS_CTE + """,
flong AS (SELECT YearEnd, HBT, DepartmentType, Age, Sex, Deprivation, v.attendance_freq, v.freq_order, v.n_patients
          FROM fcells, LATERAL (VALUES ('1', 1, one), ('2', 2, two), ('3', 3, three), ('4', 4, four),
                                       ('5+', 5, five_plus)) v(attendance_freq, freq_order, n_patients))
"""

FREQUENCY_LONG_SQL = f"WITH {_LONG_CTE} SELECT YearEnd, HBT, DepartmentType, Age, Sex, Deprivation, attendance_freq, CAST(freq_order AS INT) AS freq_order, CAST(n_patients AS BIGINT) AS n_patients FROM flong"

FREQUENCY_DISTRIBUTION_SQL = f"""
WITH {_LONG_CTE},
c AS (SELECT attendance_freq, CAST(sum(n_patients) AS BIGINT) AS n_patients,
             CAST(coalesce(sum(n_patients) FILTER (WHERE Age IS NOT NULL), 0) AS BIGINT) AS n_known FROM flong GROUP BY 1)
SELECT attendance_freq, n_patients, 100.0 * n_patients / NULLIF((SELECT sum(n_patients) FROM c), 0) AS pct_all,
       n_known, 100.0 * n_known / NULLIF((SELECT sum(n_known) FROM c), 0) AS pct_known FROM c
"""

FREQUENCY_MIX_SQL = f"""
WITH {_LONG_CTE},
c AS (SELECT 'quintile' AS "by", CAST(Deprivation AS VARCHAR) AS group_value, attendance_freq,
             CAST(sum(n_patients) AS BIGINT) AS n_patients FROM flong WHERE Deprivation IN (1, 2, 3, 4, 5) GROUP BY 1, 2, 3
      UNION ALL
      SELECT 'age', Age, attendance_freq, CAST(sum(n_patients) AS BIGINT) FROM flong WHERE Age IS NOT NULL GROUP BY 1, 2, 3)
SELECT "by", group_value, attendance_freq, n_patients,
       100.0 * n_patients / NULLIF(sum(n_patients) OVER (PARTITION BY "by", group_value), 0) AS pct FROM c
"""

FREQUENT_RATE_BY_GROUP_SQL = f"""
WITH {FREQUENT_CELLS_CTE},
k AS (SELECT *, one + two + three + four + five_plus AS tp FROM fcells WHERE Age IS NOT NULL),
c AS (SELECT 'quintile' AS "by", CAST(Deprivation AS VARCHAR) AS group_value, sum(five_plus) AS frequent, sum(tp) AS total
      FROM k WHERE Deprivation IN (1, 2, 3, 4, 5) GROUP BY 1, 2
      UNION ALL SELECT 'age', Age, sum(five_plus), sum(tp) FROM k GROUP BY 1, 2
      UNION ALL SELECT 'sex', Sex, sum(five_plus), sum(tp) FROM k WHERE Sex IN ('Male', 'Female') GROUP BY 1, 2)
SELECT "by", group_value, CAST(frequent AS BIGINT) AS frequent, CAST(total AS BIGINT) AS total,
       100.0 * frequent / NULLIF(total, 0) AS pct FROM c
"""

FREQUENT_RATE_OVERALL_SQL = f"""
WITH {FREQUENT_CELLS_CTE}
SELECT min(YearEnd) AS year_end, count(*) AS n_rows, CAST(sum(total_patients) AS BIGINT) AS patients,
       100.0 * sum(frequent) / NULLIF(sum(total_patients), 0) AS pct_5plus,
       100.0 * sum(repeat_att) / NULLIF(sum(total_patients), 0) AS pct_2plus
FROM ftable
"""

