"""Monitoring queries: inequality of attendance, unusual admission rates, forecasts, and the gate for new releases."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edrates.functions import month_start
from edrates.operators.joins import capped_year
from edrates.plans.catalog import Extracts
from edrates.plans.model_tables import (_DEMO_ROWS, ADMISSION_OUTCOME_CTE, admission_outcome,
                                        valid_demographic_rows)
from edrates.plans.population import joint_population, latest_year, zone_population_bands
from edrates.plans.sql_common import ZONE_BANDS_CTE, month_date_sql
from edrates.schemas import FREQUENCY_BUCKETS, QUINTILES
from edrates.session import new_output_dir

# ---------------------------------------------------------------- inequality


def deprivation_inequality(demographic_rows: DataFrame, population: DataFrame, latest: Column) -> DataFrame:
    """Slope and relative index of inequality of attendance rates per year and age band.

    A quintile's position is the share of people less deprived than its middle
    person, so positions average 1/2 by population, which shortens the
    regression slope to the two sums below.  Quintiles without people weigh nothing.
    """
    def per_quintile(value: str, quintile: str) -> list[Column]:
        return [F.sum(F.when(F.col(quintile) == q, F.col(value))).alias(f"{value}{q}") for q in QUINTILES]

    counts = (valid_demographic_rows(demographic_rows)
              .select(F.year(month_start("Month")).alias("year"), "Age", "Deprivation", F.col("NumberOfAttendances").alias("n"))
              .groupBy("year", "Age").agg(*per_quintile("n", "Deprivation"))
              .withColumn("Year_", capped_year(F.col("year"), latest)))
    people = (population.select(F.col("Year").alias("Year_"), "Age", "Quintile", F.col("population").alias("p"))
              .groupBy("Year_", "Age").agg(*per_quintile("p", "Quintile")))
    joined = counts.join(people, ["Year_", "Age"], "left")
    p = {q: F.greatest(F.coalesce(f"p{q}", F.lit(0)), F.lit(0)) for q in QUINTILES}
    n = {q: F.when(p[q] > 0, F.coalesce(f"n{q}", F.lit(0))).otherwise(0) for q in QUINTILES}
    total = sum(p.values())
    off = {q: (sum((p[r] for r in QUINTILES if r > q), F.lit(0)) + p[q] / 2) / F.nullif(total, F.lit(0)) - 0.5
           for q in QUINTILES}
    several = sum((p[q] > 0).cast("int") for q in QUINTILES) > 1
    slope = F.when(several, 1000.0 * sum(n[q] * off[q] for q in QUINTILES) / sum(p[q] * off[q] * off[q] for q in QUINTILES))
    out = joined.select("year", "Age", sum(n.values()).cast("long").alias("attendances"), total.cast("long").alias("population"),
                        slope.alias("slope_index"))
    rate = 1000.0 * F.col("attendances") / F.nullif("population", F.lit(0))
    return out.select("year", "Age", "attendances", "population", rate.alias("rate"), "slope_index",
                      (F.col("slope_index") / F.nullif(rate, F.lit(0.0))).alias("relative_index"))


# ---------------------------------------------------------------- funnel

#: Standard deviations from the expected number of admissions beyond which a site is flagged.
FUNNEL_LIMIT = 3.0


def site_admission_funnel(outcome: DataFrame, sites: DataFrame) -> DataFrame:
    """Each site's admissions against those expected from its mix of ages and department types.

    The limits widen with the overdispersion between sites.  National rates come from
    rows already summed per site, so no task sees more than a row per site.
    """
    group = Window.partitionBy("Age", "DepartmentType")
    cells = (outcome.where(F.col("Age").isNotNull() & (F.col("total_attendances") > 0))
             .groupBy("TreatmentLocation", "Age", "DepartmentType")
             .agg(F.sum("total_attendances").alias("n"), F.sum("admitted").alias("a"))
             .withColumn("r", F.sum("a").over(group) / F.sum("n").over(group)))
    found = cells.groupBy("TreatmentLocation").agg(
        F.sum("n").alias("attendances"), F.sum("a").alias("admitted"), F.sum(F.col("n") * F.col("r")).alias("expected"),
        F.sum(F.col("n") * F.col("r") * (1 - F.col("r"))).alias("v"))
    gap = F.col("admitted") - F.col("expected")
    phi = found.select(F.greatest(F.avg(F.when(F.col("v") > 0, gap * gap / F.col("v"))), F.lit(1.0))).scalar()
    names = sites.groupBy(F.col("TreatmentLocationCode").alias("TreatmentLocation")).agg(
        F.min("TreatmentLocationName").alias("site_name"))
    return (found.withColumn("phi", phi)
            .withColumn("z", F.when(F.col("v") > 0, gap / F.sqrt(F.col("phi") * F.col("v"))))
            .join(names, "TreatmentLocation", "left")
            .select("TreatmentLocation", "site_name", "attendances", "admitted", "expected",
                    (F.col("admitted") / F.nullif("expected", F.lit(0.0))).alias("ratio"), "phi", "z",
                    (F.abs("z") > FUNNEL_LIMIT).alias("outside")))


# ---------------------------------------------------------------- forecast

YEAR = 12


def forecast_year(history: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected counts of the 12 months after ``history``, and their standard errors.

    The mean of the last 12 months times each calendar month's usual share of its
    year.  Errors come from forecasting the earlier years the same way.
    """
    def expected(past: np.ndarray) -> np.ndarray:
        if len(past) < YEAR:
            return np.full(YEAR, past.mean() if len(past) else 0.0)
        years = past[len(past) % YEAR:].reshape(-1, YEAR)
        means = years.mean(axis=1, keepdims=True)
        if not means[-1, 0]:
            return np.zeros(YEAR)
        return means[-1, 0] * (years / np.where(means > 0, means, np.inf))[means[:, 0] > 0].mean(axis=0)

    history = np.trim_zeros(history, "f")
    forecast = expected(history)
    misses = [(history[end:end + YEAR] - e) ** 2 / np.maximum(e, 1.0)
              for end in range(len(history) - YEAR, YEAR - 1, -YEAR) for e in [expected(history[:end])]]
    spread = max(1.0, float(np.mean(misses))) if misses else max(1.0, float(history.var() / max(history.mean(), 1.0))) \
        if len(history) else 1.0
    return forecast, np.sqrt(spread * np.maximum(forecast, 1.0))


def attendance_forecast(demographic_rows: DataFrame) -> DataFrame:
    """Next year's monthly attendances per board, and the same forecast tried on the last observed year.

    A task holds one board's months at a time.
    """
    month = month_start("Month")
    monthly = (demographic_rows.where(month.isNotNull())
               .groupBy("HBT", (F.year(month) * YEAR + F.month(month) - 1).alias("at"))
               .agg(F.coalesce(F.sum("NumberOfAttendances"), F.lit(0)).alias("n")))
    span = monthly.agg(F.min("at").alias("first"), F.max("at").alias("last")).first()
    first, last = span["first"] or 0, span["last"] or 0

    def board(pdf: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(last - first + 1)
        counts[pdf["at"].to_numpy() - first] = pdf["n"].to_numpy()
        parts = []
        for kind, start in (("test", last - YEAR + 1), ("forecast", last + 1)):
            expected, error = forecast_year(counts[:max(start - first, 0)])
            at = np.arange(start, start + YEAR)
            actual = [int(counts[a - first]) if a >= first else 0 for a in at] if kind == "test" else [None] * YEAR
            parts.append(pd.DataFrame({
                "HBT": pdf["HBT"].iloc[0], "kind": kind, "Month": at // YEAR * 100 + at % YEAR + 1,
                "actual": pd.array(actual, dtype="Int64"), "forecast": expected,
                "lower": np.maximum(expected - 1.96 * error, 0), "upper": expected + 1.96 * error}))
        return pd.concat(parts)

    return monthly.groupBy("HBT").applyInPandas(
        board, "HBT string, kind string, Month int, actual long, forecast double, lower double, upper double")


# ---------------------------------------------------------------- release gate

_MONTH, _ATTENDANCES = ("Month", "yyyyMM", "^[0-9]{6}$"), ["NumberOfAttendances"]
#: Period column, its date pattern and form, and the count columns of each count extract.
COUNT_EXTRACTS = {
    "ae_demographics": (_MONTH, _ATTENDANCES),
    "ae_weekly": (("WeekEndingDate", "yyyyMMdd", "^[0-9]{8}$"), ["NumberOfAttendancesEpisode"]),
    "ae_referrals": (_MONTH, _ATTENDANCES),
    "ae_discharges": (_MONTH, _ATTENDANCES),
    "ae_frequency": (("YearEnd", "yyyy-MM-dd", "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), [c for c, _ in FREQUENCY_BUCKETS]),
    "ae_timing": (_MONTH, _ATTENDANCES),
}


def check_release(rows: DataFrame, period: tuple[str, str, str], counts: list[str]) -> DataFrame:
    """Distinct rows with their number of ``copies``, ``reasons`` against them and the ``status`` that follows."""
    column, pattern, form = period
    text = F.col(column).cast("string")
    real = F.coalesce(text.rlike(form) & F.try_to_date(text, pattern).isNotNull(), F.lit(False))
    good = F.lit(True)
    for c in counts:
        good = good & F.coalesce(F.col(c) >= 0, F.lit(False))
    reasons = F.array_compact(F.array(F.when(~real, "period"), F.when(~good, "count")))
    return (rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies")).withColumn("reasons", reasons)
            .withColumn("status", F.when(F.size("reasons") > 0, "quarantined").otherwise("accepted")))


def release_gate(x: Extracts, folder: str) -> DataFrame:
    """Sort the rows of all count extracts into accepted and quarantined ones, and count them.

    ``folder`` gets a table per extract, partitioned by ``status``; each extract is read once.
    """
    reports = []
    for name, (period, counts) in COUNT_EXTRACTS.items():
        checked = check_release(x.raw(name), period, counts)
        checked.write.partitionBy("status").parquet(f"{folder}/{name}")
        written = x.spark.read.schema(checked.schema).parquet(f"{folder}/{name}")
        accepted = F.col("status") == "accepted"
        total = sum(F.col(c) for c in counts)
        reports.append(written.agg(
            F.coalesce(F.sum("copies"), F.lit(0)).alias("n_rows"),
            F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("n_repeats"),
            F.count_if(F.array_contains("reasons", "period")).alias("n_bad_period"),
            F.count_if(F.array_contains("reasons", "count")).alias("n_bad_count"),
            F.count_if(~accepted).alias("n_quarantined"), F.count_if(accepted).alias("n_accepted"),
            F.coalesce(F.sum(F.when(accepted, total)), F.lit(0)).alias("total_accepted"))
            .select(F.lit(name).alias("extract"), "*"))
    out = reports[0]
    for report in reports[1:]:
        out = out.unionAll(report)
    return out


# ---------------------------------------------------------------- jobs

def deprivation_inequality_job(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts.of(spark, root)
    raw = x.raw("zone_population")
    people = joint_population(zone_population_bands(raw), x.raw("zone_lookup"))
    return deprivation_inequality(x.demographic_rows(), people, latest_year(raw))


def site_admission_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts.of(spark, root)
    return site_admission_funnel(admission_outcome(x.discharge_rows()), x.raw("ae_sites"))


def attendance_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return attendance_forecast(Extracts.of(spark, root).demographic_rows())


def release_gate_job(spark: SparkSession, root: str) -> DataFrame:
    return release_gate(Extracts.of(spark, root), new_output_dir(spark, "release"))


# ---------------------------------------------------------------- reference SQL

DEPRIVATION_INEQUALITY_SQL = f"""
WITH {ZONE_BANDS_CTE},
people AS (SELECT b.Age, b.Year, l.SIMD2020V2CountryQuintile AS q, sum(b.population) AS p
           FROM zone_bands b JOIN zone_lookup l USING (DataZone) GROUP BY ALL),
a AS (SELECT CAST(year({month_date_sql()}) AS INT) AS y, Age, Deprivation AS q, sum(NumberOfAttendances) AS n
      FROM {_DEMO_ROWS} WHERE Deprivation IN (1, 2, 3, 4, 5) AND Age IS NOT NULL AND Sex IN ('Male', 'Female')
      GROUP BY ALL),
groups AS (SELECT DISTINCT y, Age FROM a),
c AS (SELECT g.y, g.Age, p.q, coalesce(a.n, 0) AS n, p.p,
             (sum(p.p) OVER (PARTITION BY g.y, g.Age ORDER BY p.q DESC) - p.p / 2.0)
             / sum(p.p) OVER (PARTITION BY g.y, g.Age) AS x
      FROM groups g JOIN people p ON p.Age = g.Age AND p.p > 0 AND p.q BETWEEN 1 AND 5
           AND p.Year = least(g.y, (SELECT max(Year) FROM zone_population))
      LEFT JOIN a ON a.y = g.y AND a.Age = g.Age AND a.q = p.q),
s AS (SELECT y, Age, sum(n) AS n, sum(p) AS p, count(*) AS k,
             1000 * (sum(x * n) - sum(p * x) * sum(n) / sum(p)) / (sum(p * x * x) - sum(p * x) ** 2 / sum(p)) AS slope
      FROM c GROUP BY ALL)
SELECT g.y AS year, g.Age, CAST(coalesce(n, 0) AS BIGINT) AS attendances, CAST(coalesce(p, 0) AS BIGINT) AS population,
       1000.0 * n / p AS rate, CASE WHEN k > 1 THEN slope END AS slope_index,
       CASE WHEN k > 1 AND n > 0 THEN slope / (1000.0 * n / p) END AS relative_index
FROM groups g LEFT JOIN s ON s.y IS NOT DISTINCT FROM g.y AND s.Age = g.Age
"""

SITE_ADMISSION_FUNNEL_SQL = f"""
WITH {ADMISSION_OUTCOME_CTE},
k AS (SELECT * FROM outcome WHERE Age IS NOT NULL AND total_attendances > 0),
rates AS (SELECT Age, DepartmentType, sum(admitted) / sum(total_attendances) AS r FROM k GROUP BY ALL),
s AS (SELECT TreatmentLocation, CAST(sum(total_attendances) AS BIGINT) AS attendances, CAST(sum(admitted) AS BIGINT) AS admitted,
             sum(total_attendances * r) AS expected, sum(total_attendances * r * (1 - r)) AS v
      FROM k JOIN rates ON k.Age = rates.Age AND k.DepartmentType IS NOT DISTINCT FROM rates.DepartmentType GROUP BY ALL),
d AS (SELECT greatest(avg((admitted - expected) ** 2 / v), 1.0) AS phi FROM s WHERE v > 0),
names AS (SELECT TreatmentLocationCode AS code, min(TreatmentLocationName) AS site_name FROM ae_sites GROUP BY ALL),
f AS (SELECT s.*, phi, CASE WHEN v > 0 THEN (admitted - expected) / sqrt(phi * v) END AS z FROM s, d)
SELECT TreatmentLocation, site_name, attendances, admitted, expected, admitted / nullif(expected, 0) AS ratio, phi, z,
       abs(z) > 3 AS outside
FROM f LEFT JOIN names ON code = TreatmentLocation
"""


def _gate_sql(name: str, column: str, form: str, date_format: str, counts: list[str]) -> str:
    fine = " AND ".join(f"coalesce({c} >= 0, false)" for c in counts)
    text = f"CAST({column} AS VARCHAR)"
    real = f"coalesce(regexp_matches({text}, '{form}') AND try_strptime({text}, '{date_format}') IS NOT NULL, false)"
    return f"""
SELECT '{name}' AS extract, (SELECT count(*) FROM {name}) AS n_rows, (SELECT count(*) FROM {name}) - count(*) AS n_repeats,
       count(*) FILTER (NOT real) AS n_bad_period, count(*) FILTER (NOT fine) AS n_bad_count,
       count(*) FILTER (NOT (real AND fine)) AS n_quarantined, count(*) FILTER (real AND fine) AS n_accepted,
       CAST(coalesce(sum({' + '.join(counts)}) FILTER (real AND fine), 0) AS BIGINT) AS total_accepted
FROM (SELECT *, {real} AS real, {fine} AS fine FROM (SELECT DISTINCT * FROM {name}))"""


_DATE_FORMATS = {"yyyyMM": "%Y%m", "yyyyMMdd": "%Y%m%d", "yyyy-MM-dd": "%Y-%m-%d"}
RELEASE_GATE_SQL = " UNION ALL ".join(
    _gate_sql(name, column, form, _DATE_FORMATS[pattern], counts)
    for name, ((column, pattern, form), counts) in COUNT_EXTRACTS.items())
