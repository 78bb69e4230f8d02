"""Descriptive queries over the site-level extracts: weekly activity,
referral sources, discharge destinations and attendance timing.

Report splits ('All' next to each band, 'all' next to 'Type 1') are produced by
exploding each row into its labels and aggregating once.  Rankings over
per-site results use the distributed row numbering of ``operators.ids``;
rankings inside a handful of levels (six age bands per scope) use a window
partitioned by scope, which holds at most those few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edrates.functions import band_order, hour_block, level_position, month_start, pct
from edrates.operators.ids import row_numbers
from edrates.operators.loess import loess_sql, loess_trend
from edrates.operators.stats import approx_quantiles
from edrates.plans.catalog import Extracts
from edrates.plans.clean import HOUR_SQL, trimmed_site_name, hour_of_label
from edrates.plans.sql_common import AGE_SQL, day_date_sql, month_date_sql, recode_sql
from edrates.schemas import ADMITTED_BROAD, ADMITTED_NARROW, DAYS

N = "NumberOfAttendances"


def _labels(*items: Column) -> Column:
    return F.explode(F.array_compact(F.array(*items)))


def _site_names(sites_raw: DataFrame) -> DataFrame:
    return sites_raw.select(F.col("TreatmentLocationCode").alias("TreatmentLocation"),
                            trimmed_site_name(F.col("TreatmentLocationName")).alias("name"),
                            "Status")


# ---------------------------------------------------------------- weekly activity

def activity_coverage(weekly_raw: DataFrame) -> DataFrame:
    """Sites, boards, categories, week range and row count of the weekly extract."""
    d = F.try_to_date(F.col("WeekEndingDate").cast("string"), "yyyyMMdd")
    return weekly_raw.agg(
        F.count_distinct("TreatmentLocation").alias("n_sites"),
        F.count_distinct("HBT").alias("n_boards"),
        F.count_distinct("AttendanceCategory").alias("n_categories"),
        F.min(d).alias("first_week"), F.max(d).alias("last_week"),
        F.count_distinct("WeekEndingDate").alias("n_weeks"),
        F.count(F.lit(1)).alias("n_rows"))


def site_week_totals(weekly_all: DataFrame) -> DataFrame:
    """Attendances per site and week ('All' category rows)."""
    return weekly_all.groupBy("TreatmentLocation", "week_date").agg(
        F.sum("NumberOfAttendancesEpisode").alias("attendances"))


def site_weeks_reported(weekly_all: DataFrame, sites_raw: DataFrame) -> DataFrame:
    """Weeks reported per site with its board, name and status, fewest first."""
    per_site = weekly_all.groupBy("TreatmentLocation").agg(
        F.min("HBT").alias("HBT"), F.count_distinct("week_date").alias("n_weeks"))
    ranked = row_numbers(per_site, ["n_weeks", "TreatmentLocation"], "rank")
    return ranked.join(_site_names(sites_raw), "TreatmentLocation", "left").select(
        "TreatmentLocation", "HBT", "name", "Status", "n_weeks", F.col("rank").cast("int"))


def site_weekly_average(weekly_all: DataFrame, sites_raw: DataFrame) -> DataFrame:
    """Weeks, total and mean weekly attendances per site, overall and per calendar year."""
    weeks = site_week_totals(weekly_all)
    groups = _labels(F.lit("All"), F.year("week_date").cast("string"))
    agg = (weeks.select("TreatmentLocation", "attendances", groups.alias("year_group"))
           .groupBy("TreatmentLocation", "year_group")
           .agg(F.count(F.lit(1)).alias("n_weeks"), F.sum("attendances").alias("total")))
    return agg.join(_site_names(sites_raw), "TreatmentLocation", "left").select(
        "TreatmentLocation", "year_group", "name", "n_weeks", "total",
        (F.col("total") / F.col("n_weeks")).alias("mean_weekly"))


def top_sites(weekly_all: DataFrame, sites_raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` listed sites with the highest mean weekly attendances (ties by code)."""
    means = (site_week_totals(weekly_all).groupBy("TreatmentLocation")
             .agg(F.avg("attendances").alias("overall_mean"))
             .join(_site_names(sites_raw), "TreatmentLocation", "left_semi"))
    top = means.orderBy(F.desc("overall_mean"), F.asc("TreatmentLocation")).limit(k)
    return top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("overall_mean"), F.asc("TreatmentLocation"))).cast("int"))


def top_sites_trend(weekly_all: DataFrame, sites_raw: DataFrame, k: int = 10) -> DataFrame:
    """Top sites by mean weekly attendances with their mean per calendar year."""
    top = F.broadcast(top_sites(weekly_all, sites_raw, k))
    yearly = (site_week_totals(weekly_all).join(top.select("TreatmentLocation"),
                                                "TreatmentLocation", "left_semi")
              .groupBy("TreatmentLocation", F.year("week_date").alias("year"))
              .agg(F.avg("attendances").alias("year_mean")))
    return (yearly.join(top, "TreatmentLocation")
            .join(_site_names(sites_raw), "TreatmentLocation", "left")
            .select("rank", "TreatmentLocation", "name", "year", "overall_mean", "year_mean"))


# ---------------------------------------------------------------- referrals

def referral_totals(referral_rows: DataFrame) -> DataFrame:
    """Attendances by source overall (with a national percentage) and by source and band."""
    agg = (referral_rows.select("Referral", N, _labels(F.lit("All"), F.col("Age")).alias("age_group"))
           .groupBy("Referral", "age_group").agg(F.sum(N).alias("total")))
    grand = referral_rows.select(F.sum(N)).scalar()
    return agg.select("Referral", "age_group", "total", F.when(
        F.col("age_group") == "All", F.bround(pct("total", grand), 1)).alias("pct"))


def top_sites_referral_mix(referral_rows: DataFrame, weekly_all: DataFrame,
                           sites_raw: DataFrame, k: int = 10) -> DataFrame:
    """Source percentages within each of the ``k`` busiest sites."""
    top = F.broadcast(top_sites(weekly_all, sites_raw, k).select("TreatmentLocation"))
    cells = (referral_rows.join(top, "TreatmentLocation", "left_semi")
             .groupBy("TreatmentLocation", "Referral").agg(F.sum(N).alias("total")))
    site_tot = cells.groupBy("TreatmentLocation").agg(F.sum("total").alias("_site"))
    return cells.join(site_tot, "TreatmentLocation").select(
        "TreatmentLocation", "Referral", "total", pct("total", "_site").alias("pct"))


# ---------------------------------------------------------------- discharges and admission

def discharge_totals(discharge_rows: DataFrame) -> DataFrame:
    """Attendances by destination for all ages and per band, with the share in each group."""
    agg = (discharge_rows.select("Discharge", N, _labels(F.lit("All"), F.col("Age")).alias("age_group"))
           .groupBy("Discharge", "age_group").agg(F.sum(N).alias("total")))
    group_tot = agg.groupBy("age_group").agg(F.sum("total").alias("_g"))
    return agg.join(group_tot, "age_group").select("Discharge", "age_group", "total",
                                                   pct("total", "_g").alias("pct"))


def _admitted(n: Column, labels: list[str]) -> Column:
    return F.coalesce(F.sum(F.when(F.col("Discharge").isin(labels), n)), F.lit(0))


def _scope() -> Column:
    return _labels(F.lit("all"), F.when(F.col("DepartmentType") == "Type 1", F.lit("Type 1")))


def admission_rate_trend(discharge_rows: DataFrame) -> DataFrame:
    """Monthly admission percentage (same hospital) with a loess trend, all and Type 1."""
    n = F.col(N)
    monthly = (discharge_rows.select(month_start("Month").alias("m_date"), "Discharge", N,
                                     _scope().alias("scope"))
               .groupBy("scope", "m_date")
               .agg(_admitted(n, ADMITTED_NARROW).alias("admitted"), F.sum(n).alias("total")))
    origin = monthly.select(F.min("m_date")).scalar()
    monthly = monthly.withColumns({"rate": pct("admitted", "total"),
                                   "_x": F.datediff("m_date", origin).cast("double")})
    return loess_trend(monthly, ["scope"], "_x", "rate").select(
        "scope", "m_date", "admitted", "total", "rate", "trend")


def admission_rate_by_department(discharge_rows: DataFrame) -> DataFrame:
    """Admission rate and share of attendances per department type, all ages and known ages."""
    n = F.col(N)
    ages = _labels(F.lit("all"), F.when(F.col("Age").isNotNull(), F.lit("known")))
    agg = (discharge_rows.select("DepartmentType", "Discharge", N, ages.alias("ages"))
           .groupBy("DepartmentType", "ages")
           .agg(_admitted(n, ADMITTED_NARROW).alias("admitted"), F.sum(n).alias("total")))
    version = agg.groupBy("ages").agg(F.sum("total").alias("_v"))
    return agg.join(version, "ages").select(
        "DepartmentType", "ages", "admitted", "total", pct("admitted", "total").alias("rate"),
        pct("total", "_v").alias("share"))


def admission_rate_by_age(discharge_rows: DataFrame) -> DataFrame:
    """Admission rate per age band, ranked highest first within 'all' and 'Type 1'."""
    n = F.col(N)
    agg = (discharge_rows.where(F.col("Age").isNotNull())
           .select("Age", "Discharge", N, _scope().alias("scope"))
           .groupBy("scope", "Age")
           .agg(_admitted(n, ADMITTED_NARROW).alias("admitted"), F.sum(n).alias("total"))
           .withColumn("rate", pct("admitted", "total")))
    w = Window.partitionBy("scope").orderBy(F.desc_nulls_last("rate"), band_order("Age"))
    return agg.select("scope", "Age", "admitted", "total", "rate",
                      F.row_number().over(w).cast("int").alias("rank"))


def admission_rate_overall(discharge_rows: DataFrame) -> DataFrame:
    """Overall admission rate, narrow and broad, for all ages and for known ages."""
    n = F.col(N)
    known = F.col("Age").isNotNull()
    row = discharge_rows.agg(
        _admitted(n, ADMITTED_NARROW).alias("na"), _admitted(n, ADMITTED_BROAD).alias("ba"),
        F.sum(n).alias("ta"),
        F.coalesce(F.sum(F.when(known & F.col("Discharge").isin(ADMITTED_NARROW), n)), F.lit(0)).alias("nk"),
        F.coalesce(F.sum(F.when(known & F.col("Discharge").isin(ADMITTED_BROAD), n)), F.lit(0)).alias("bk"),
        F.coalesce(F.sum(F.when(known, n)), F.lit(0)).alias("tk"))

    def entry(defn, ages, a, t):
        return F.struct(F.lit(defn).alias("definition"), F.lit(ages).alias("ages"),
                        F.col(a).alias("admitted"), F.col(t).alias("total"))
    rows = row.select(F.inline(F.array(entry("narrow", "all", "na", "ta"),
                                       entry("broad", "all", "ba", "ta"),
                                       entry("narrow", "known", "nk", "tk"),
                                       entry("broad", "known", "bk", "tk"))))
    return rows.withColumn("rate", pct("admitted", "total"))


def series_loess_trend(discharge_rows: DataFrame) -> DataFrame:
    """Loess trend of every site's monthly admission rate, each site fitted on its own months."""
    n = F.col(N)
    monthly = (discharge_rows.groupBy("TreatmentLocation", month_start("Month").alias("m_date"))
               .agg(_admitted(n, ADMITTED_NARROW).alias("_a"), F.sum(n).alias("_t"))
               .where(F.col("_t") > 0)
               .select("TreatmentLocation", "m_date", pct("_a", "_t").alias("rate")))
    monthly = monthly.withColumn("_x", F.unix_date("m_date").cast("double"))
    return loess_trend(monthly, ["TreatmentLocation"], "_x", "rate").select(
        "TreatmentLocation", "m_date", "rate", "trend")


# ---------------------------------------------------------------- timing

def day_hour_matrix(timing_rows: DataFrame) -> DataFrame:
    """Attendances by weekday and hour, and by weekday and four-hour block."""
    hour = hour_of_label("Hour")
    slots = F.explode(F.array(F.struct(F.lit("hour").alias("grain"), hour.alias("slot")),
                              F.struct(F.lit("block").alias("grain"), hour_block(hour).alias("slot"))))
    agg = (timing_rows.where(hour.isNotNull()).select("Day", N, slots.alias("_s"))
           .groupBy("Day", "_s.grain", "_s.slot").agg(F.sum(N).alias("attendances")))
    return agg.select("Day", level_position("Day", DAYS).alias("day_order"), "grain", "slot",
                      "attendances")


def out_of_hours_share(timing_rows: DataFrame, boards: DataFrame) -> DataFrame:
    """Out-of-hours percentage by month (with a loess trend) and by board (with its name)."""
    n = F.col(N)
    m_date = month_start("Month")
    keys = F.explode(F.array(
        F.struct(F.lit("month").alias("by"), F.date_format(m_date, "yyyy-MM-dd").alias("group_value")),
        F.struct(F.lit("board").alias("by"), F.col("HBT").alias("group_value"))))
    agg = (timing_rows.select("InOut", N, keys.alias("_k"))
           .groupBy("_k.by", "_k.group_value")
           .agg(F.coalesce(F.sum(F.when(F.col("InOut") == "Out of Hours", n)), F.lit(0)).alias("ooh"),
                F.sum(n).alias("total"))
           .withColumn("pct", pct("ooh", "total")))
    months = agg.where(F.col("by") == "month").withColumn(
        "_x", F.unix_date(F.to_date("group_value")).cast("double"))
    months = loess_trend(months, [], "_x", "pct").withColumn("name", F.lit(None).cast("string"))
    names = boards.select(F.col("HBT").alias("group_value"), F.col("HBName").alias("name"))
    by_board = (agg.where(F.col("by") == "board").join(names, "group_value", "left")
                .withColumn("trend", F.lit(None).cast("double")))
    cols = ["by", "group_value", "name", "ooh", "total", "pct", "trend"]
    return months.select(*cols).unionByName(by_board.select(*cols))


def _days_in_month(m_date: Column, weekend: bool) -> Column:
    days = F.sequence(m_date, F.last_day(m_date))
    is_wkd = (lambda d: F.dayofweek(d).isin(1, 7)) if weekend else (
        lambda d: ~F.dayofweek(d).isin(1, 7))
    return F.size(F.filter(days, is_wkd))


def weekday_weekend_average(timing_rows: DataFrame) -> DataFrame:
    """Monthly weekday and weekend totals over 5 and 2 days, and over the month's true day counts."""
    agg = (timing_rows.where(F.col("Week").isin("Weekday", "Weekend"))
           .groupBy(month_start("Month").alias("m_date"), F.col("Week").alias("period"))
           .agg(F.sum(N).alias("total")))
    wkd = F.col("period") == "Weekend"
    return agg.select(
        "m_date", "period", "total",
        (F.col("total") / F.when(wkd, F.lit(2.0)).otherwise(F.lit(5.0))).alias("avg_daily"),
        F.try_divide(F.col("total").cast("double"),
                     F.when(wkd, _days_in_month(F.col("m_date"), True))
                     .otherwise(_days_in_month(F.col("m_date"), False))).alias("per_day"))


def weekend_share(timing_rows: DataFrame) -> DataFrame:
    """Monthly weekend percentage with a loess trend."""
    n = F.col(N)
    agg = (timing_rows.groupBy(month_start("Month").alias("m_date"))
           .agg(F.coalesce(F.sum(F.when(F.col("Week") == "Weekend", n)), F.lit(0)).alias("weekend"),
                F.sum(n).alias("total"))
           .withColumn("pct", pct("weekend", "total")))
    agg = agg.withColumn("_x", F.unix_date("m_date").cast("double"))
    return loess_trend(agg, [], "_x", "pct").select("m_date", "weekend", "total", "pct", "trend")


QUANTILE_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def attendance_quantiles_approx(timing_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Sketch-based quantiles of monthly site-cell attendance counts per department type."""
    cells = timing_rows.groupBy("Month", "TreatmentLocation", "DepartmentType").agg(
        F.sum(N).alias("value"))
    q = approx_quantiles(cells, "value", QUANTILE_PROBS, ["DepartmentType"], accuracy)
    return q.select("DepartmentType", "p", F.col("value").cast("long"), "n")


# ---------------------------------------------------------------- jobs

def activity_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return activity_coverage(Extracts.of(spark, root).raw("ae_weekly"))


def site_weeks_reported_job(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts.of(spark, root)
    return site_weeks_reported(x.weekly_all_rows(), x.raw("ae_sites"))


def site_weekly_average_job(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts.of(spark, root)
    return site_weekly_average(x.weekly_all_rows(), x.raw("ae_sites"))


def top_sites_trend_job(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts.of(spark, root)
    return top_sites_trend(x.weekly_all_rows(), x.raw("ae_sites"))


def referral_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return referral_totals(Extracts.of(spark, root).referral_rows())


def top_sites_referral_mix_job(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts.of(spark, root)
    return top_sites_referral_mix(x.referral_rows(), x.weekly_all_rows(), x.raw("ae_sites"))


def discharge_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return discharge_totals(Extracts.of(spark, root).discharge_rows())


def admission_rate_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return admission_rate_trend(Extracts.of(spark, root).discharge_rows())


def admission_rate_by_department_job(spark: SparkSession, root: str) -> DataFrame:
    return admission_rate_by_department(Extracts.of(spark, root).discharge_rows())


def admission_rate_by_age_job(spark: SparkSession, root: str) -> DataFrame:
    return admission_rate_by_age(Extracts.of(spark, root).discharge_rows())


def admission_rate_overall_job(spark: SparkSession, root: str) -> DataFrame:
    return admission_rate_overall(Extracts.of(spark, root).discharge_rows())


def series_loess_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return series_loess_trend(Extracts.of(spark, root).discharge_rows())


def day_hour_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    return day_hour_matrix(Extracts.of(spark, root).timing_rows())


def out_of_hours_share_job(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts.of(spark, root)
    return out_of_hours_share(x.timing_rows(), x.board_names())


def weekday_weekend_average_job(spark: SparkSession, root: str) -> DataFrame:
    return weekday_weekend_average(Extracts.of(spark, root).timing_rows())


def weekend_share_job(spark: SparkSession, root: str) -> DataFrame:
    return weekend_share(Extracts.of(spark, root).timing_rows())


def attendance_quantiles_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return attendance_quantiles_approx(Extracts.of(spark, root).timing_rows())


# ---------------------------------------------------------------- reference SQL

WEEKLY_ALL_CTE = (f"wk AS (SELECT *, {day_date_sql('WeekEndingDate')} AS week_date FROM "
                  f"(SELECT DISTINCT * FROM ae_weekly WHERE AttendanceCategory = 'All')), "
                  f"sw AS (SELECT TreatmentLocation, week_date, sum(NumberOfAttendancesEpisode) AS attendances "
                  f"FROM wk GROUP BY 1, 2), "
                  f"names AS (SELECT TreatmentLocationCode AS TreatmentLocation, "
                  f"regexp_replace(TreatmentLocationName, "
                  f"'^[ \\t\\r\\n\\f\\x{{A0}}]+|[ \\t\\r\\n\\f\\x{{A0}}]+$', '', 'g') AS name, "
                  f"Status FROM ae_sites)")

TOP_SITES_CTE = (WEEKLY_ALL_CTE + ", means AS (SELECT TreatmentLocation, avg(attendances) AS overall_mean "
                 "FROM sw WHERE TreatmentLocation IN (SELECT TreatmentLocation FROM names) GROUP BY 1), "
                 "top AS (SELECT *, CAST(row_number() OVER (ORDER BY overall_mean DESC, TreatmentLocation) AS INT) AS rank "
                 "FROM means ORDER BY overall_mean DESC, TreatmentLocation LIMIT 10)")

ACTIVITY_COVERAGE_SQL = f"""
SELECT count(DISTINCT TreatmentLocation) AS n_sites, count(DISTINCT HBT) AS n_boards,
       count(DISTINCT AttendanceCategory) AS n_categories,
       min({day_date_sql('WeekEndingDate')}) AS first_week, max({day_date_sql('WeekEndingDate')}) AS last_week,
       count(DISTINCT WeekEndingDate) AS n_weeks, count(*) AS n_rows
FROM ae_weekly
"""

SITE_WEEKS_REPORTED_SQL = f"""
WITH {WEEKLY_ALL_CTE},
s AS (SELECT TreatmentLocation, min(HBT) AS HBT, count(DISTINCT week_date) AS n_weeks FROM wk GROUP BY 1)
SELECT s.TreatmentLocation, s.HBT, n.name, n.Status, s.n_weeks,
       CAST(row_number() OVER (ORDER BY s.n_weeks, s.TreatmentLocation) AS INT) AS rank
FROM s LEFT JOIN names n USING (TreatmentLocation)
"""

SITE_WEEKLY_AVERAGE_SQL = f"""
WITH {WEEKLY_ALL_CTE},
g AS (SELECT TreatmentLocation, 'All' AS year_group, count(*) AS n_weeks, CAST(sum(attendances) AS BIGINT) AS total FROM sw GROUP BY 1
      UNION ALL
      SELECT TreatmentLocation, CAST(year(week_date) AS VARCHAR), count(*), CAST(sum(attendances) AS BIGINT) FROM sw GROUP BY 1, 2)
SELECT g.TreatmentLocation, g.year_group, n.name, g.n_weeks, g.total, g.total / g.n_weeks AS mean_weekly
FROM g LEFT JOIN names n USING (TreatmentLocation)
"""

TOP_SITES_TREND_SQL = f"""
WITH {TOP_SITES_CTE}
SELECT t.rank, t.TreatmentLocation, n.name, CAST(year(sw.week_date) AS INT) AS year, t.overall_mean,
       avg(sw.attendances) AS year_mean
FROM top t JOIN sw USING (TreatmentLocation) LEFT JOIN names n USING (TreatmentLocation)
GROUP BY 1, 2, 3, 4, 5
"""

REF_ROWS_CTE = (f"ref AS (SELECT Month, HBT, TreatmentLocation, DepartmentType, {AGE_SQL} AS Age, "
                f"{recode_sql('Referral')} AS Referral, NumberOfAttendances "
                f"FROM (SELECT DISTINCT * FROM ae_referrals))")

REFERRAL_TOTALS_SQL = f"""
WITH {REF_ROWS_CTE}
SELECT Referral, 'All' AS age_group, CAST(sum(NumberOfAttendances) AS BIGINT) AS total,
       round_even(100.0 * sum(NumberOfAttendances) / (SELECT sum(NumberOfAttendances) FROM ref), 1) AS pct
FROM ref GROUP BY 1
UNION ALL
SELECT Referral, Age, CAST(sum(NumberOfAttendances) AS BIGINT), NULL FROM ref WHERE Age IS NOT NULL GROUP BY 1, 2
"""

TOP_SITES_REFERRAL_MIX_SQL = f"""
WITH {TOP_SITES_CTE}, {REF_ROWS_CTE},
c AS (SELECT TreatmentLocation, Referral, CAST(sum(NumberOfAttendances) AS BIGINT) AS total FROM ref
      WHERE TreatmentLocation IN (SELECT TreatmentLocation FROM top) GROUP BY 1, 2)
SELECT TreatmentLocation, Referral, total, 100.0 * total / sum(total) OVER (PARTITION BY TreatmentLocation) AS pct FROM c
"""

DIS_ROWS_CTE = (f"dis AS (SELECT Month, {month_date_sql()} AS m_date, HBT, TreatmentLocation, DepartmentType, "
                f"{AGE_SQL} AS Age, {recode_sql('Discharge')} AS Discharge, NumberOfAttendances "
                f"FROM (SELECT DISTINCT * FROM ae_discharges))")

DISCHARGE_TOTALS_SQL = f"""
WITH {DIS_ROWS_CTE},
c AS (SELECT Discharge, 'All' AS age_group, CAST(sum(NumberOfAttendances) AS BIGINT) AS total FROM dis GROUP BY 1
      UNION ALL SELECT Discharge, Age, CAST(sum(NumberOfAttendances) AS BIGINT) FROM dis WHERE Age IS NOT NULL GROUP BY 1, 2)
SELECT Discharge, age_group, total, 100.0 * total / sum(total) OVER (PARTITION BY age_group) AS pct FROM c
"""

_ADM = "CAST(coalesce(sum(NumberOfAttendances) FILTER (WHERE Discharge = 'Admission to same Hospital'), 0) AS BIGINT)"

ADMISSION_RATE_TREND_SQL = f"""
WITH {DIS_ROWS_CTE},
sc AS (SELECT 'all' AS scope, * FROM dis UNION ALL SELECT 'Type 1', * FROM dis WHERE DepartmentType = 'Type 1'),
m AS (SELECT scope, m_date, {_ADM} AS admitted, CAST(sum(NumberOfAttendances) AS BIGINT) AS total FROM sc GROUP BY 1, 2),
s AS (SELECT scope AS g, m_date, CAST(date_diff('day', DATE '1970-01-01', m_date) AS DOUBLE) AS x,
             100.0 * admitted / NULLIF(total, 0) AS y, admitted, total FROM m),
{loess_sql('s', 'scope')}
SELECT s.g AS scope, s.m_date, s.admitted, s.total, s.y AS rate, f.trend
FROM s LEFT JOIN lo_fit f ON f.g = s.g AND f.x0 = s.x
"""

ADMISSION_RATE_BY_DEPARTMENT_SQL = f"""
WITH {DIS_ROWS_CTE},
v AS (SELECT 'all' AS ages, * FROM dis UNION ALL SELECT 'known', * FROM dis WHERE Age IS NOT NULL),
c AS (SELECT DepartmentType, ages, {_ADM} AS admitted, CAST(sum(NumberOfAttendances) AS BIGINT) AS total FROM v GROUP BY 1, 2)
SELECT DepartmentType, ages, admitted, total, 100.0 * admitted / NULLIF(total, 0) AS rate,
       100.0 * total / sum(total) OVER (PARTITION BY ages) AS share FROM c
"""

ADMISSION_RATE_BY_AGE_SQL = f"""
WITH {DIS_ROWS_CTE},
sc AS (SELECT 'all' AS scope, * FROM dis UNION ALL SELECT 'Type 1', * FROM dis WHERE DepartmentType = 'Type 1'),
c AS (SELECT scope, Age, {_ADM} AS admitted, CAST(sum(NumberOfAttendances) AS BIGINT) AS total
      FROM sc WHERE Age IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, 100.0 * admitted / NULLIF(total, 0) AS rate FROM c)
SELECT scope, Age, admitted, total, rate,
       CAST(row_number() OVER (PARTITION BY scope ORDER BY rate DESC NULLS LAST,
            list_position(['Under 18', '18-24', '25-39', '40-64', '65-74', '75 plus'], Age)) AS INT) AS rank
FROM r
"""

ADMISSION_RATE_OVERALL_SQL = f"""
WITH {DIS_ROWS_CTE},
d AS (SELECT 'narrow' AS definition, ['Admission to same Hospital'] AS labels
      UNION ALL SELECT 'broad', ['Admission to same Hospital', 'Transferred to Other Hospital/Service']),
a AS (SELECT 'all' AS ages UNION ALL SELECT 'known'),
c AS (SELECT d.definition, a.ages,
             CAST(coalesce(sum(x.NumberOfAttendances) FILTER (WHERE list_contains(d.labels, x.Discharge)), 0) AS BIGINT) AS admitted,
             CAST(coalesce(sum(x.NumberOfAttendances), 0) AS BIGINT) AS total
      FROM d, a, dis x WHERE a.ages = 'all' OR x.Age IS NOT NULL GROUP BY 1, 2)
SELECT definition, ages, admitted, total, 100.0 * admitted / NULLIF(total, 0) AS rate FROM c
"""

SERIES_LOESS_TREND_SQL = f"""
WITH {DIS_ROWS_CTE},
m AS (SELECT TreatmentLocation, m_date, {_ADM} AS a, sum(NumberOfAttendances) AS t FROM dis GROUP BY 1, 2),
s AS (SELECT TreatmentLocation AS g, m_date, CAST(date_diff('day', DATE '1970-01-01', m_date) AS DOUBLE) AS x,
             100.0 * a / t AS y FROM m WHERE t > 0),
{loess_sql('s', 'site')}
SELECT s.g AS TreatmentLocation, s.m_date, s.y AS rate, f.trend
FROM s LEFT JOIN lo_fit f ON f.g = s.g AND f.x0 = s.x
"""

TIM_ROWS_CTE = (f"tim AS (SELECT *, {month_date_sql()} AS m_date, {HOUR_SQL} AS hr "
                f"FROM (SELECT DISTINCT * FROM ae_timing))")

DAY_HOUR_MATRIX_SQL = f"""
WITH {TIM_ROWS_CTE},
c AS (SELECT Day, 'hour' AS grain, hr AS slot, CAST(sum(NumberOfAttendances) AS BIGINT) AS attendances
      FROM tim WHERE hr IS NOT NULL GROUP BY 1, 3
      UNION ALL
      SELECT Day, 'block', CAST(floor(hr / 4) + 1 AS INT), CAST(sum(NumberOfAttendances) AS BIGINT)
      FROM tim WHERE hr IS NOT NULL GROUP BY 1, 3)
SELECT Day, CAST(list_position(['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'], Day) AS INT) AS day_order,
       grain, slot, attendances FROM c
"""

_OOH = "CAST(coalesce(sum(NumberOfAttendances) FILTER (WHERE InOut = 'Out of Hours'), 0) AS BIGINT)"

OUT_OF_HOURS_SHARE_SQL = f"""
WITH {TIM_ROWS_CTE},
m AS (SELECT m_date, {_OOH} AS ooh, CAST(sum(NumberOfAttendances) AS BIGINT) AS total FROM tim GROUP BY 1),
s AS (SELECT 0 AS g, m_date, CAST(date_diff('day', DATE '1970-01-01', m_date) AS DOUBLE) AS x,
             100.0 * ooh / NULLIF(total, 0) AS y, ooh, total FROM m),
{loess_sql('s', None)},
b AS (SELECT HBT, {_OOH} AS ooh, CAST(sum(NumberOfAttendances) AS BIGINT) AS total FROM tim GROUP BY 1)
SELECT 'month' AS by, strftime(s.m_date, '%Y-%m-%d') AS group_value, CAST(NULL AS VARCHAR) AS name,
       s.ooh, s.total, s.y AS pct, f.trend
FROM s LEFT JOIN lo_fit f ON f.g = s.g AND f.x0 = s.x
UNION ALL
SELECT 'board', b.HBT, d.AreaName, b.ooh, b.total, 100.0 * b.ooh / NULLIF(b.total, 0), NULL
FROM b LEFT JOIN area_density d ON d.AreaType = 'Health board' AND d.AreaCode = b.HBT
"""

WEEKDAY_WEEKEND_AVERAGE_SQL = f"""
WITH {TIM_ROWS_CTE},
c AS (SELECT m_date, Week AS period, CAST(sum(NumberOfAttendances) AS BIGINT) AS total FROM tim
      WHERE Week IN ('Weekday', 'Weekend') GROUP BY 1, 2),
days AS (SELECT m_date, count(*) FILTER (WHERE dayofweek(d) IN (0, 6)) AS n_wkd,
                count(*) FILTER (WHERE dayofweek(d) NOT IN (0, 6)) AS n_wk
         FROM (SELECT DISTINCT m_date FROM c) x,
              LATERAL (SELECT unnest(generate_series(x.m_date, last_day(x.m_date), INTERVAL 1 DAY))::DATE AS d) y
         GROUP BY 1)
SELECT c.m_date, c.period, c.total,
       c.total / CASE WHEN c.period = 'Weekend' THEN 2.0 ELSE 5.0 END AS avg_daily,
       c.total / CASE WHEN c.period = 'Weekend' THEN d.n_wkd ELSE d.n_wk END AS per_day
FROM c JOIN days d USING (m_date)
"""

WEEKEND_SHARE_SQL = f"""
WITH {TIM_ROWS_CTE},
m AS (SELECT m_date, CAST(coalesce(sum(NumberOfAttendances) FILTER (WHERE Week = 'Weekend'), 0) AS BIGINT) AS weekend,
             CAST(sum(NumberOfAttendances) AS BIGINT) AS total FROM tim GROUP BY 1),
s AS (SELECT 0 AS g, m_date, CAST(date_diff('day', DATE '1970-01-01', m_date) AS DOUBLE) AS x,
             100.0 * weekend / NULLIF(total, 0) AS y, weekend, total FROM m),
{loess_sql('s', None)}
SELECT s.m_date, s.weekend, s.total, s.y AS pct, f.trend FROM s LEFT JOIN lo_fit f ON f.g = s.g AND f.x0 = s.x
"""

ATTENDANCE_QUANTILES_APPROX_SQL = f"""
WITH {TIM_ROWS_CTE},
c AS (SELECT Month, TreatmentLocation, DepartmentType, sum(NumberOfAttendances) AS value FROM tim GROUP BY 1, 2, 3),
r AS (SELECT DepartmentType, value, row_number() OVER (PARTITION BY DepartmentType ORDER BY value) AS rk,
             count(*) OVER (PARTITION BY DepartmentType) AS n FROM c),
p AS (SELECT unnest([0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]) AS p)
SELECT r.DepartmentType, p.p, CAST(r.value AS BIGINT) AS value, r.n
FROM r, p WHERE r.rk = greatest(CAST(ceil(p.p * r.n) AS BIGINT), 1)
"""
