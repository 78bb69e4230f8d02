"""Typing and cleaning of the raw count extracts.

Every extract arrives with repeated deliveries (rows identical in every column),
late rows for old periods and several spellings of "missing".  Each cleaner

1. drops exact repeats (``without_repeats``),
2. restricts and recodes categories,
3. sums the measure per output cell (a second, map-side combined aggregation).

Null is a value of every grouping key, as in the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edrates.functions import keep_levels, month_start, recode_unknown, sunday_week, week_date
from edrates.plans.sql_common import AGE_SQL, day_date_sql, month_date_sql, recode_sql
from edrates.schemas import AGE_BANDS
from edrates.session import new_output_dir
from edrates.sources import read_extract, write_table

#: Leading/trailing white space in site names, including non-breaking spaces.
NAME_EDGE_PATTERN = r"^[ \t\r\n\f\x{A0}]+|[ \t\r\n\f\x{A0}]+$"


def without_repeats(raw: DataFrame) -> DataFrame:
    """The rows of an extract, each delivered once.

    Rows are dealt out by all their columns before any are compared.  Repeats are few and
    far apart, so a task that compared what it scans would hold nearly all of it in memory,
    and a file packs tens of millions of such rows.
    """
    return raw.repartition(*raw.columns).distinct()


def trimmed_site_name(c) -> F.Column:
    """Site name without white space, non-breaking spaces included, at its ends."""
    return F.regexp_replace(c, NAME_EDGE_PATTERN, "")


def clean_site_name(c) -> F.Column:
    """Trimmed site name with inner runs of spaces collapsed."""
    return F.regexp_replace(trimmed_site_name(c), " {2,}", " ")


def with_month_parts(df: DataFrame, month: str = "Month") -> DataFrame:
    """Add ``m_date`` (first day), ``year`` and ``m_num`` (1-12) from a yyyyMM month."""
    d = month_start(month)
    return df.withColumns({"m_date": d, "year": F.year(d), "m_num": F.month(d)})


def clean_sites(raw: DataFrame) -> DataFrame:
    """Typed, trimmed site dimension keyed by site code."""
    return raw.select(
        F.col("TreatmentLocationCode").alias("site_code"),
        F.col("HB").alias("board"),
        clean_site_name(F.col("TreatmentLocationName")).alias("name"),
        F.col("TreatmentLocationPostcode").alias("postcode"),
        F.col("CurrentDepartmentType").alias("department_type"),
        F.col("Status").alias("status"),
        F.coalesce(F.col("Status") == "Open", F.lit(False)).alias("is_open"),
        F.col("Comments").alias("comments"))


def clean_demographics(raw: DataFrame) -> DataFrame:
    """One row per month, board, department type, age band, sex and quintile."""
    keys = ["Month", "HBT", "DepartmentType", "Age", "Sex", "Deprivation"]
    cells = (without_repeats(raw)
             .withColumn("Age", keep_levels("Age", AGE_BANDS))
             .groupBy(*keys).agg(F.sum("NumberOfAttendances").alias("NumberOfAttendances")))
    return with_month_parts(cells).select(
        "Month", "m_date", "year", "m_num", "HBT", "DepartmentType", "Age", "Sex",
        "Deprivation", "NumberOfAttendances")


def clean_weekly_activity(raw: DataFrame) -> DataFrame:
    """Weekly site activity with week dates and Sunday-based week numbers."""
    cells = (without_repeats(raw)
             .groupBy("WeekEndingDate", "HBT", "TreatmentLocation", "AttendanceCategory")
             .agg(F.sum("NumberOfAttendancesEpisode").alias("attendances")))
    d = week_date("WeekEndingDate")
    return cells.select(d.alias("week_date"), F.year(d).alias("year"),
                        sunday_week(d).alias("week_num"), "HBT", "TreatmentLocation",
                        "AttendanceCategory", "attendances")


def _clean_site_category(raw: DataFrame, category: str) -> DataFrame:
    keys = ["Month", "HBT", "TreatmentLocation", "DepartmentType", "Age", category]
    cells = (without_repeats(raw)
             .withColumns({"Age": keep_levels("Age", AGE_BANDS),
                           category: recode_unknown(category)})
             .groupBy(*keys).agg(F.sum("NumberOfAttendances").alias("NumberOfAttendances")))
    return with_month_parts(cells).select(
        "Month", "m_date", "year", "m_num", *keys[1:], "NumberOfAttendances")


def clean_referrals(raw: DataFrame) -> DataFrame:
    """Referral extract: missing sources become 'Not Known', ages restricted to bands."""
    return _clean_site_category(raw, "Referral")


def clean_discharges(raw: DataFrame) -> DataFrame:
    """Discharge extract: missing destinations become 'Not Known', ages restricted."""
    return _clean_site_category(raw, "Discharge")


FREQUENCY_OUT = [("OneAttendance", "one"), ("TwoAttendances", "two"),
                 ("ThreeAttendances", "three"), ("FourAttendances", "four"),
                 ("FivePlusAttendances", "five_plus")]


def clean_frequency_snapshot(raw: DataFrame) -> DataFrame:
    """Repeat-attendance snapshot: one row per cell with five buckets and their total."""
    keys = ["YearEnd", "HBT", "DepartmentType", "Age", "Sex", "Deprivation"]
    cells = (without_repeats(raw).withColumn("Age", keep_levels("Age", AGE_BANDS))
             .groupBy(*keys)
             .agg(*[F.coalesce(F.sum(src), F.lit(0)).alias(dst) for src, dst in FREQUENCY_OUT]))
    return cells.withColumn("total_patients", sum(F.col(dst) for _, dst in FREQUENCY_OUT))


#: Hour labels that can be read: 'HH:00 to HH:59' with the same HH, 00-23.
HOUR_LABEL_PATTERN = r"^([01][0-9]|2[0-3]):00 to ([01][0-9]|2[0-3]):59$"


def hour_of_label(c) -> F.Column:
    """Hour of day (0-23) of an 'HH:00 to HH:59' label; null for any other text."""
    col = F.col(c) if isinstance(c, str) else c
    ok = col.rlike(HOUR_LABEL_PATTERN) & (F.substring(col, 1, 2) == F.substring(col, 10, 2))
    return F.when(ok, F.substring(col, 1, 2).cast("int"))


def clean_timing(raw: DataFrame) -> DataFrame:
    """Attendance timing with hour of day, weekend and out-of-hours flags."""
    keys = ["Month", "HBT", "TreatmentLocation", "DepartmentType", "Day", "hour",
            "weekend", "out_of_hours"]
    cells = (without_repeats(raw)
             .withColumns({"hour": hour_of_label("Hour"),
                           "weekend": F.col("Week") == "Weekend",
                           "out_of_hours": F.col("InOut") == "Out of Hours"})
             .groupBy(*keys).agg(F.sum("NumberOfAttendances").alias("NumberOfAttendances")))
    return cells.withColumn("m_date", month_start("Month")).select(
        "Month", "m_date", *keys[1:], "NumberOfAttendances")


# ---------------------------------------------------------------- jobs

def _write_and_read(spark: SparkSession, df: DataFrame, name: str,
                    partition_by: list[str] | None = None) -> DataFrame:
    path = write_table(df, new_output_dir(spark, name), partition_by)
    out = spark.read.parquet(path)
    return out.select(*df.columns)


def clean_sites_job(spark: SparkSession, root: str) -> DataFrame:
    """Read the site list with its declared schema, clean it and write the site table."""
    return _write_and_read(spark, clean_sites(read_extract(spark, root, "ae_sites")),
                           "clean_sites")


def clean_demographics_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean the demographic extract and write it partitioned by year."""
    return _write_and_read(
        spark, clean_demographics(read_extract(spark, root, "ae_demographics")),
        "clean_demographics", ["year"])


def clean_weekly_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return _write_and_read(
        spark, clean_weekly_activity(read_extract(spark, root, "ae_weekly")),
        "clean_weekly_activity")


def clean_referrals_job(spark: SparkSession, root: str) -> DataFrame:
    return _write_and_read(
        spark, clean_referrals(read_extract(spark, root, "ae_referrals")), "clean_referrals")


def clean_discharges_job(spark: SparkSession, root: str) -> DataFrame:
    return _write_and_read(
        spark, clean_discharges(read_extract(spark, root, "ae_discharges")),
        "clean_discharges")


def clean_frequency_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    return _write_and_read(
        spark, clean_frequency_snapshot(read_extract(spark, root, "ae_frequency")),
        "clean_frequency_snapshot")


def clean_timing_job(spark: SparkSession, root: str) -> DataFrame:
    return _write_and_read(spark, clean_timing(read_extract(spark, root, "ae_timing")),
                           "clean_timing")


# ---------------------------------------------------------------- reference SQL

CLEAN_SITES_SQL = r"""
SELECT TreatmentLocationCode AS site_code, HB AS board,
       regexp_replace(regexp_replace(TreatmentLocationName,
           '^[ \t\r\n\f\x{A0}]+|[ \t\r\n\f\x{A0}]+$', '', 'g'), ' {2,}', ' ', 'g') AS name,
       TreatmentLocationPostcode AS postcode, CurrentDepartmentType AS department_type,
       Status AS status, coalesce(Status = 'Open', false) AS is_open, Comments AS comments
FROM ae_sites
""".replace(r"\xa0", " ")

CLEAN_DEMOGRAPHICS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ae_demographics),
c AS (SELECT Month, HBT, DepartmentType, {AGE_SQL} AS Age, Sex, Deprivation,
             CAST(sum(NumberOfAttendances) AS BIGINT) AS NumberOfAttendances
      FROM d GROUP BY ALL)
SELECT Month, {month_date_sql()} AS m_date, CAST(year({month_date_sql()}) AS INT) AS year,
       CAST(month({month_date_sql()}) AS INT) AS m_num, HBT, DepartmentType, Age, Sex,
       Deprivation, NumberOfAttendances
FROM c
"""

CLEAN_WEEKLY_ACTIVITY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ae_weekly),
c AS (SELECT WeekEndingDate, HBT, TreatmentLocation, AttendanceCategory,
             CAST(sum(NumberOfAttendancesEpisode) AS BIGINT) AS attendances
      FROM d GROUP BY ALL)
SELECT {day_date_sql('WeekEndingDate')} AS week_date,
       CAST(year({day_date_sql('WeekEndingDate')}) AS INT) AS year,
       CAST(strftime({day_date_sql('WeekEndingDate')}, '%U') AS INT) AS week_num,
       HBT, TreatmentLocation, AttendanceCategory, attendances
FROM c
"""


def _site_category_sql(table: str, category: str) -> str:
    return f"""
WITH d AS (SELECT DISTINCT * FROM {table}),
c AS (SELECT Month, HBT, TreatmentLocation, DepartmentType, {AGE_SQL} AS Age,
             {recode_sql(category)} AS {category},
             CAST(sum(NumberOfAttendances) AS BIGINT) AS NumberOfAttendances
      FROM d GROUP BY ALL)
SELECT Month, {month_date_sql()} AS m_date, CAST(year({month_date_sql()}) AS INT) AS year,
       CAST(month({month_date_sql()}) AS INT) AS m_num, HBT, TreatmentLocation,
       DepartmentType, Age, {category}, NumberOfAttendances
FROM c
"""


CLEAN_REFERRALS_SQL = _site_category_sql("ae_referrals", "Referral")
CLEAN_DISCHARGES_SQL = _site_category_sql("ae_discharges", "Discharge")

CLEAN_FREQUENCY_SNAPSHOT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ae_frequency),
c AS (SELECT YearEnd, HBT, DepartmentType, {AGE_SQL} AS Age, Sex, Deprivation,
             CAST(coalesce(sum(OneAttendance), 0) AS BIGINT) AS one,
             CAST(coalesce(sum(TwoAttendances), 0) AS BIGINT) AS two,
             CAST(coalesce(sum(ThreeAttendances), 0) AS BIGINT) AS three,
             CAST(coalesce(sum(FourAttendances), 0) AS BIGINT) AS four,
             CAST(coalesce(sum(FivePlusAttendances), 0) AS BIGINT) AS five_plus
      FROM d GROUP BY ALL)
SELECT *, one + two + three + four + five_plus AS total_patients FROM c
"""

HOUR_SQL = ("CASE WHEN regexp_full_match(Hour, '([01][0-9]|2[0-3]):00 to ([01][0-9]|2[0-3]):59') "
            "AND substr(Hour, 1, 2) = substr(Hour, 10, 2) THEN CAST(substr(Hour, 1, 2) AS INT) END")

CLEAN_TIMING_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ae_timing),
c AS (SELECT Month, HBT, TreatmentLocation, DepartmentType, Day, {HOUR_SQL} AS hour,
             Week = 'Weekend' AS weekend, InOut = 'Out of Hours' AS out_of_hours,
             CAST(sum(NumberOfAttendances) AS BIGINT) AS NumberOfAttendances
      FROM d GROUP BY ALL)
SELECT Month, {month_date_sql()} AS m_date, HBT, TreatmentLocation, DepartmentType, Day,
       hour, weekend, out_of_hours, NumberOfAttendances
FROM c
"""

