"""The three model tables: attendance rate, admission and frequent attendance.

Every fact side is reduced to the table's grain before any join, and each
context table is aggregated to exactly its join key, so every join is
many-to-one.  Context tables are small next to the facts and the adaptive
planner broadcasts them once their measured size is under
``spark.sql.autoBroadcastJoinThreshold``; past it the joins fall back to
sort-merge, with skewed partitions split by the adaptive skew-join rule.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edrates.functions import elapsed_index, month_start
from edrates.operators.ids import row_numbers
from edrates.operators.joins import capped_year, many_to_one_join
from edrates.plans.catalog import Extracts
from edrates.plans.clean import trimmed_site_name, with_month_parts
from edrates.plans.context import (BOARD_GRAIN, SITE_GRAIN, TIMING_BOARD_GRAIN,
                                   TIMING_SITE_GRAIN, _referral_mix_sql, _timing_mix_sql,
                                   referral_mix, timing_mix)
from edrates.plans.indicators import AREA_INDICATORS_CTE, BOARD_INDICATORS_CTE, area_indicators, board_indicators
from edrates.plans.population import joint_population, latest_year, zone_population_bands
from edrates.plans.sql_common import AGE_SQL, ZONE_BANDS_CTE, month_date_sql
from edrates.schemas import ADMITTED_BROAD, ADMITTED_NARROW, QUINTILES, SEXES
from edrates.session import shared_dir
from edrates.sources.sinks import write_report

log = logging.getLogger(__name__)

RISK_KEY = ["Month", "HBT", "Age", "Sex", "Deprivation"]
ADMISSION_KEY = ["Month", "HBT", "TreatmentLocation", "DepartmentType", "Age"]
FREQUENT_KEY = ["YearEnd", "HBT", "DepartmentType", "Age", "Sex", "Deprivation"]


# ---------------------------------------------------------------- attendance rate

def valid_demographic_rows(demographic_rows: DataFrame) -> DataFrame:
    """Rows with a quintile, an age band and a sex."""
    return demographic_rows.where(F.col("Deprivation").isin(QUINTILES)
                                  & F.col("Age").isNotNull() & F.col("Sex").isin(SEXES))


def risk_cells(demographic_rows: DataFrame) -> DataFrame:
    """Valid demographic rows summed over department types per month, board, age, sex, quintile."""
    return valid_demographic_rows(demographic_rows).groupBy(*RISK_KEY).agg(F.sum("NumberOfAttendances").alias("NumberOfAttendances"))


def risk_table(x: Extracts) -> DataFrame:
    """Attendance-rate model table with population denominator and context.

    Cells with no demographic row stay absent.  ``pop_year`` caps the year at the
    latest population year; the population join fails if a key matches twice.
    """
    cells = with_month_parts(risk_cells(x.demographic_rows()))
    origin = cells.select(F.min("m_date")).scalar()
    pop_raw = x.raw("zone_population")
    cells = cells.withColumns({"pop_year": capped_year(F.col("year"), latest_year(pop_raw)),
                               "t": elapsed_index("m_date", origin)})
    lookup = x.raw("zone_lookup")
    pop = joint_population(zone_population_bands(pop_raw), lookup).select(
        F.col("HB").alias("HBT"), F.col("Quintile").alias("Deprivation"), "Age", "Sex",
        F.col("Year").alias("pop_year"), "population")
    with_pop = many_to_one_join(cells, pop, ["HBT", "Deprivation", "Age", "Sex", "pop_year"],
                                "population")
    area = area_indicators(x.raw("zone_indicators"), lookup).select(
        F.col("HB").alias("HBT"), F.col("Quintile").alias("Deprivation"), "Income_rate",
        "crime_rate", "EMERG", "quintile_population")
    timing = timing_mix(x.timing_rows(), TIMING_BOARD_GRAIN).select(
        *TIMING_BOARD_GRAIN, "oohours_pct", "weekend_pct")
    referral = referral_mix(x.referral_rows(), BOARD_GRAIN).select(
        *BOARD_GRAIN, "pct_ref_self_referral")
    names = x.board_names().select("HBT", "HBName")
    out = (with_pop.join(area, ["HBT", "Deprivation"], "left")
           .join(timing, TIMING_BOARD_GRAIN, "left")
           .join(referral, BOARD_GRAIN, "left")
           .join(names, "HBT", "left"))
    return out.select(*RISK_KEY, "m_date", "year", "m_num", "pop_year", "t",
                      "NumberOfAttendances", "population", "Income_rate", "crime_rate", "EMERG",
                      "quintile_population", "oohours_pct", "weekend_pct",
                      "pct_ref_self_referral", "HBName")


# ---------------------------------------------------------------- admission

def admission_outcome(discharge_rows: DataFrame) -> DataFrame:
    """Admitted (narrow and broad) and total attendances per month, site, type and age band.

    Null ages are their own group.  ``t`` is days from the table's earliest
    month to the row's month, divided by 30.
    """
    n = F.col("NumberOfAttendances")
    d = F.col("Discharge")
    cells = discharge_rows.groupBy(*ADMISSION_KEY).agg(
        F.sum(n).alias("total_attendances"),
        F.coalesce(F.sum(F.when(d.isin(ADMITTED_NARROW), n)), F.lit(0)).alias("admitted"),
        F.coalesce(F.sum(F.when(d.isin(ADMITTED_BROAD), n)), F.lit(0)).alias("admitted_broad"))
    origin = cells.select(F.min(month_start("Month"))).scalar()
    return cells.select(*ADMISSION_KEY, "total_attendances", "admitted", "admitted_broad",
                        (F.col("total_attendances") - F.col("admitted")).alias("not_admitted"),
                        elapsed_index(month_start("Month"), origin).alias("t"))


ADMISSION_CONTEXT = ["pct_ref_self_referral", "pct_ref_ambulance", "oohours_pct", "weekend_pct", "Income_rate",
                     "EMERG", "total_population", "site_name", "site_status"]


def admission_table(x: Extracts, definition: str = "narrow") -> DataFrame:
    """Admission model table: outcome per site cell with referral, timing, board and site context.

    ``definition`` 'broad' counts transfers to another hospital as admissions.
    """
    return by_definition(admission_base(x), definition)


def by_definition(base: DataFrame, definition: str) -> DataFrame:
    """The narrow or the broad admission table from the one that has both outcomes."""
    if definition == "broad":
        base = base.withColumns({
            "admitted": F.col("admitted_broad"),
            "not_admitted": F.col("total_attendances") - F.col("admitted_broad")})
    return base.drop("admitted_broad")


def admission_base(x: Extracts) -> DataFrame:
    """The admission table with ``admitted_broad`` beside the narrow outcome."""
    outcome = admission_outcome(x.discharge_rows())
    referral = referral_mix(x.referral_rows(), SITE_GRAIN).select(
        *SITE_GRAIN, "pct_ref_self_referral", "pct_ref_ambulance")
    timing = timing_mix(x.timing_rows(), TIMING_SITE_GRAIN).select(
        *TIMING_SITE_GRAIN, "oohours_pct", "weekend_pct")
    boards = board_indicators(area_indicators(x.raw("zone_indicators"), x.raw("zone_lookup")),
                              ["Income_rate", "EMERG"]).withColumnRenamed("HB", "HBT")
    sites = x.raw("ae_sites").select(
        F.col("TreatmentLocationCode").alias("TreatmentLocation"),
        trimmed_site_name(F.col("TreatmentLocationName")).alias("site_name"),
        F.col("Status").alias("site_status"))
    out = (outcome.join(referral, SITE_GRAIN, "left")
           .join(timing, TIMING_SITE_GRAIN, "left")
           .join(boards, "HBT", "left")
           .join(sites, "TreatmentLocation", "left"))
    return out.select(*ADMISSION_KEY, "total_attendances", "admitted", "not_admitted", "t",
                      *ADMISSION_CONTEXT, "admitted_broad")


def admission_cohort(outcome: DataFrame) -> DataFrame:
    """Type 1 rows with a known age and positive total, indexed for hierarchical models.

    ``site_id``, ``board_id`` and ``month_id`` are 1-based ranks among the kept
    distinct values; ``t_round`` rounds half to even the days since the
    earliest kept month over 30; ``obs_id`` numbers rows by month, board, site, age.
    """
    shared_dir(outcome.sparkSession)
    # the first month, the id numbering and the row numbering all read these rows;
    # checkpointing them once keeps the upstream de-duplication from running three times
    kept = outcome.where((F.col("DepartmentType") == "Type 1") & F.col("Age").isNotNull()
                         & (F.col("total_attendances") > 0)).checkpoint(eager=True)
    origin = kept.select(F.min(month_start("Month"))).scalar()
    kept = kept.withColumn("t_round", F.bround(
        elapsed_index(month_start("Month"), origin), 0).cast("int"))
    kept = _dense_ids_together(kept, {"TreatmentLocation": "site_id", "HBT": "board_id",
                                      "Month": "month_id"})
    kept = row_numbers(kept, ["Month", "HBT", "TreatmentLocation", "Age"], "obs_id")
    return kept.select("Month", "HBT", "TreatmentLocation", "Age", "total_attendances",
                       "admitted", "site_id", "board_id", "month_id", "t_round", "obs_id")


def _dense_ids_together(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Dense 1-based ids for several key columns from one distributed numbering.

    The distinct values of every column are tagged with the column and
    numbered together in (column, value) order; each id is the value's number
    minus the first number of its column, plus one.  Values compare as text
    for strings and numerically for numbers, through a sortable text key.
    """
    parts = None
    for i, (col, _) in enumerate(columns.items()):
        dtype = dict(df.dtypes)[col]
        value = F.col(col).cast("string")
        key = F.lpad(value, 20, "0") if dtype in ("int", "bigint") else value
        part = df.select(F.lit(i).alias("_kind"), key.alias("_key"), value.alias("_value")).distinct()
        parts = part if parts is None else parts.unionByName(part)
    numbered = row_numbers(parts, ["_kind", "_key"], "_n")
    first = numbered.groupBy("_kind").agg(F.min("_n").alias("_first"))
    ids = numbered.join(F.broadcast(first), "_kind").withColumn(
        "_id", (F.col("_n") - F.col("_first") + 1).cast("int"))
    for i, (col, name) in enumerate(columns.items()):
        sub = ids.where(F.col("_kind") == i).select(F.col("_value").alias("_v"),
                                                    F.col("_id").alias(name))
        df = df.join(sub, df[col].cast("string") == sub["_v"], "left").drop("_v")
    return df


def site_admission_centred(x: Extracts) -> DataFrame:
    """Cohort rows with self-referral and weekend shares centred on their site's mean.

    Site means come from a grouped aggregate joined back (not a window), so a
    site holding most rows is still split across tasks by the skew-join rule.
    """
    cohort = admission_outcome(x.discharge_rows()).where(
        (F.col("DepartmentType") == "Type 1") & F.col("Age").isNotNull()
        & (F.col("total_attendances") > 0)).select(*ADMISSION_KEY)
    referral = referral_mix(x.referral_rows(), SITE_GRAIN).select(*SITE_GRAIN,
                                                                  "pct_ref_self_referral")
    timing = timing_mix(x.timing_rows(), TIMING_SITE_GRAIN).select(*TIMING_SITE_GRAIN,
                                                                   "weekend_pct")
    rows = cohort.join(referral, SITE_GRAIN, "left").join(timing, TIMING_SITE_GRAIN, "left")
    means = rows.groupBy("TreatmentLocation").agg(
        F.avg("pct_ref_self_referral").alias("_m_self"), F.avg("weekend_pct").alias("_m_wkd"))
    out = rows.join(means, "TreatmentLocation", "left")
    return out.select("Month", "HBT", "TreatmentLocation", "Age",
                      (F.col("pct_ref_self_referral") - F.col("_m_self")).alias("self_ref_centred"),
                      (F.col("weekend_pct") - F.col("_m_wkd")).alias("weekend_centred"))


# ---------------------------------------------------------------- frequent attendance

def frequent_cells(freq: DataFrame) -> DataFrame:
    """Snapshot cells valid for modelling, before the positive-total filter."""
    return freq.where(F.col("Age").isNotNull() & F.col("Sex").isin(SEXES)
                      & F.col("Deprivation").isin(QUINTILES) & F.col("HBT").isNotNull()
                      & F.col("DepartmentType").isNotNull())


def frequent_table(freq: DataFrame) -> DataFrame:
    """Frequent-attender model table with 5+ and 2+ outcomes per valid snapshot cell."""
    cells = frequent_cells(freq).where(F.col("total_patients") > 0)
    return cells.select(
        *FREQUENT_KEY,
        F.col("five_plus").alias("frequent"),
        (F.col("one") + F.col("two") + F.col("three") + F.col("four")).alias("not_frequent"),
        (F.col("two") + F.col("three") + F.col("four") + F.col("five_plus")).alias("repeat_att"),
        F.col("one").alias("not_repeat_att"), "total_patients")


def frequent_indicator_table(table: DataFrame, area: DataFrame) -> DataFrame:
    """Frequent-attender table with four area indicators of the cell's board and quintile."""
    ind = area.select(F.col("HB").alias("HBT"), F.col("Quintile").alias("Deprivation"),
                      "Income_rate", "EMERG", "crime_rate", "drive_GP")
    return table.join(ind, ["HBT", "Deprivation"], "left").select(
        *FREQUENT_KEY, "frequent", "total_patients", "Income_rate", "EMERG", "crime_rate",
        "drive_GP")


# ---------------------------------------------------------------- checks used by the jobs

def assert_frequent_table(table: DataFrame) -> None:
    """Fail unless every total is positive and both outcomes cover the same cells."""
    row = table.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("total_patients") <= 0).alias("bad_total"),
        F.count_if(F.col("frequent") + F.col("not_frequent") != F.col("total_patients"))
        .alias("bad_5"),
        F.count_if(F.col("repeat_att") + F.col("not_repeat_att") != F.col("total_patients"))
        .alias("bad_2")).first()
    if row["bad_total"]:
        raise ValueError(f"{row['bad_total']} frequent-attender cells have no patients")
    if row["bad_5"] or row["bad_2"]:
        raise ValueError("5+ and 2+ outcomes do not cover the same cells")


def report_table(table: DataFrame, key: list[str], context: list[str], name: str) -> dict:
    """Row count, duplicate keys and rows lacking each context column, also written as a small table."""
    per_key = table.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"),
                                      *[F.count_if(F.col(c).isNull()).alias(c) for c in context])
    stats = per_key.agg(F.sum("_n").alias("n_rows"), F.count_if(F.col("_n") > 1).alias("dup"),
                        *[F.sum(c).alias(c) for c in context]).first()
    report = {"table": name, "n_rows": stats["n_rows"], "duplicate_keys": stats["dup"],
              **{f"null_{c}": stats[c] for c in context}}
    log.info("model table %s: %s", name, report)
    write_report(table.sparkSession, name, {k: v for k, v in report.items() if k != "table"})
    return report


def reconcile_risk_total(table: DataFrame, demographic_rows: DataFrame) -> None:
    """Fail unless the table holds exactly the attendances of the valid demographic rows."""
    n = F.sum("NumberOfAttendances")
    wanted, found = valid_demographic_rows(demographic_rows).agg(n).first()[0], table.agg(n).first()[0]
    if wanted != found:
        raise ValueError(f"the rate table holds {found} attendances, its input {wanted}")


# ---------------------------------------------------------------- jobs

def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    from edrates.plans.clean import _write_and_read
    return _write_and_read(spark, df, name)


def risk_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Build, write and check the attendance-rate model table."""
    x = Extracts.of(spark, root)
    table = _written(spark, risk_table(x), "risk_table")
    reconcile_risk_total(table, x.demographic_rows())
    report_table(table, RISK_KEY, ["population", "Income_rate", "oohours_pct",
                                   "pct_ref_self_referral", "HBName"], "risk")
    return table


def admission_outcome_job(spark: SparkSession, root: str) -> DataFrame:
    return admission_outcome(Extracts.of(spark, root).discharge_rows())


def admission_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Build, check and write the narrow and broad admission tables; return the narrow one."""
    base = _written(spark, admission_base(Extracts.of(spark, root)), "admission_base")
    narrow = _written(spark, by_definition(base, "narrow"), "admission_narrow")
    broad = _written(spark, by_definition(base, "broad"), "admission_broad")
    for name, t in (("admission_narrow", narrow), ("admission_broad", broad)):
        over = t.where(F.col("admitted") > F.col("total_attendances")).count()
        if over:
            log.warning("%s: %d rows with admitted above total", name, over)
        report_table(t, ADMISSION_KEY, ADMISSION_CONTEXT, name)
    return narrow


def admission_cohort_job(spark: SparkSession, root: str) -> DataFrame:
    return admission_cohort(admission_outcome(Extracts.of(spark, root).discharge_rows()))


def site_admission_centred_job(spark: SparkSession, root: str) -> DataFrame:
    return site_admission_centred(Extracts.of(spark, root))


def frequent_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Build, assert and write the frequent-attender model table."""
    table = frequent_table(Extracts.of(spark, root).frequency())
    assert_frequent_table(table)
    return _written(spark, table, "frequent_table")


def frequent_indicator_table_job(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts.of(spark, root)
    return frequent_indicator_table(frequent_table(x.frequency()),
                                    area_indicators(x.raw("zone_indicators"), x.raw("zone_lookup")))


# ---------------------------------------------------------------- reference SQL

_DEMO_ROWS = f"(SELECT Month, HBT, DepartmentType, {AGE_SQL} AS Age, Sex, Deprivation, NumberOfAttendances FROM (SELECT DISTINCT * FROM ae_demographics))"

RISK_TABLE_SQL = f"""
WITH {ZONE_BANDS_CTE},
joint AS (SELECT l.HB, l.SIMD2020V2CountryQuintile AS Quintile, b.Age, b.Sex, b.Year,
                 CAST(sum(b.population) AS BIGINT) AS population
          FROM zone_bands b LEFT JOIN zone_lookup l USING (DataZone) GROUP BY ALL),
{AREA_INDICATORS_CTE},
tm AS ({_timing_mix_sql(TIMING_BOARD_GRAIN)}),
rm AS ({_referral_mix_sql(BOARD_GRAIN)}),
cells AS (SELECT Month, HBT, Age, Sex, Deprivation,
                 CAST(sum(NumberOfAttendances) AS BIGINT) AS NumberOfAttendances
          FROM {_DEMO_ROWS}
          WHERE Deprivation IN (1, 2, 3, 4, 5) AND Age IS NOT NULL AND Sex IN ('Male', 'Female')
          GROUP BY ALL),
c2 AS (SELECT *, {month_date_sql()} AS m_date FROM cells),
c3 AS (SELECT *, CAST(year(m_date) AS INT) AS year, CAST(month(m_date) AS INT) AS m_num,
              CAST(least(year(m_date), (SELECT max(Year) FROM zone_population)) AS INT) AS pop_year,
              CAST(date_diff('day', (SELECT min(m_date) FROM c2), m_date) AS DOUBLE) / 30.0 AS t
       FROM c2)
SELECT c.Month, c.HBT, c.Age, c.Sex, c.Deprivation, c.m_date, c.year, c.m_num, c.pop_year, c.t,
       c.NumberOfAttendances, j.population, a.Income_rate, a.crime_rate, a.EMERG,
       a.quintile_population, tm.oohours_pct, tm.weekend_pct, rm.pct_ref_self_referral,
       d.AreaName AS HBName
FROM c3 c
LEFT JOIN joint j ON j.HB = c.HBT AND j.Quintile = c.Deprivation AND j.Age = c.Age
     AND j.Sex = c.Sex AND j.Year = c.pop_year
LEFT JOIN area a ON a.HB = c.HBT AND a.Quintile = c.Deprivation
LEFT JOIN tm ON tm.Month = c.Month AND tm.HBT = c.HBT
LEFT JOIN rm ON rm.Month = c.Month AND rm.HBT = c.HBT AND rm.Age = c.Age
LEFT JOIN area_density d ON d.AreaType = 'Health board' AND d.AreaCode = c.HBT
"""

ADMISSION_OUTCOME_CTE = f"""
o0 AS (SELECT Month, HBT, TreatmentLocation, DepartmentType, {AGE_SQL} AS Age,
              CAST(sum(NumberOfAttendances) AS BIGINT) AS total_attendances,
              CAST(coalesce(sum(NumberOfAttendances) FILTER (WHERE Discharge = 'Admission to same Hospital'), 0) AS BIGINT) AS admitted,
              CAST(coalesce(sum(NumberOfAttendances) FILTER (WHERE Discharge IN ('Admission to same Hospital', 'Transferred to Other Hospital/Service')), 0) AS BIGINT) AS admitted_broad
       FROM (SELECT DISTINCT * FROM ae_discharges) GROUP BY 1, 2, 3, 4, 5),
outcome AS (
  SELECT *, total_attendances - admitted AS not_admitted,
         CAST(date_diff('day', (SELECT min({month_date_sql()}) FROM o0), {month_date_sql()}) AS DOUBLE) / 30.0 AS t
  FROM (SELECT * FROM o0))
"""

ADMISSION_OUTCOME_SQL = f"""
WITH {ADMISSION_OUTCOME_CTE}
SELECT Month, HBT, TreatmentLocation, DepartmentType, Age, total_attendances, admitted,
       admitted_broad, not_admitted, t FROM outcome
"""

ADMISSION_TABLE_SQL = f"""
WITH {ADMISSION_OUTCOME_CTE},
{BOARD_INDICATORS_CTE},
rm AS ({_referral_mix_sql(SITE_GRAIN)}),
tm AS ({_timing_mix_sql(TIMING_SITE_GRAIN)})
SELECT o.Month, o.HBT, o.TreatmentLocation, o.DepartmentType, o.Age, o.total_attendances,
       o.admitted, o.not_admitted, o.t, rm.pct_ref_self_referral, rm.pct_ref_ambulance,
       tm.oohours_pct, tm.weekend_pct, b.Income_rate, b.EMERG, b.total_population,
       regexp_replace(s.TreatmentLocationName,
           '^[ \\t\\r\\n\\f\\x{{A0}}]+|[ \\t\\r\\n\\f\\x{{A0}}]+$', '', 'g') AS site_name,
       s.Status AS site_status
FROM outcome o
LEFT JOIN rm ON rm.Month = o.Month AND rm.HBT = o.HBT AND rm.TreatmentLocation = o.TreatmentLocation
     AND rm.DepartmentType = o.DepartmentType AND rm.Age = o.Age
LEFT JOIN tm ON tm.Month = o.Month AND tm.HBT = o.HBT AND tm.TreatmentLocation = o.TreatmentLocation
     AND tm.DepartmentType = o.DepartmentType
LEFT JOIN board_ind b ON b.HB = o.HBT
LEFT JOIN ae_sites s ON s.TreatmentLocationCode = o.TreatmentLocation
"""

ADMISSION_COHORT_SQL = f"""
WITH {ADMISSION_OUTCOME_CTE},
k AS (SELECT * FROM outcome WHERE DepartmentType = 'Type 1' AND Age IS NOT NULL AND total_attendances > 0)
SELECT Month, HBT, TreatmentLocation, Age, total_attendances, admitted,
       CAST(dense_rank() OVER (ORDER BY TreatmentLocation) AS INT) AS site_id,
       CAST(dense_rank() OVER (ORDER BY HBT) AS INT) AS board_id,
       CAST(dense_rank() OVER (ORDER BY Month) AS INT) AS month_id,
       CAST(round_even(CAST(date_diff('day', (SELECT min({month_date_sql()}) FROM k), {month_date_sql()}) AS DOUBLE) / 30.0, 0) AS INT) AS t_round,
       row_number() OVER (ORDER BY Month, HBT, TreatmentLocation, Age) AS obs_id
FROM k
"""

SITE_ADMISSION_CENTRED_SQL = f"""
WITH {ADMISSION_OUTCOME_CTE},
rm AS ({_referral_mix_sql(SITE_GRAIN)}),
tm AS ({_timing_mix_sql(TIMING_SITE_GRAIN)}),
r AS (SELECT o.Month, o.HBT, o.TreatmentLocation, o.Age, rm.pct_ref_self_referral, tm.weekend_pct
      FROM outcome o
      LEFT JOIN rm ON rm.Month = o.Month AND rm.HBT = o.HBT AND rm.TreatmentLocation = o.TreatmentLocation
           AND rm.DepartmentType = o.DepartmentType AND rm.Age = o.Age
      LEFT JOIN tm ON tm.Month = o.Month AND tm.HBT = o.HBT AND tm.TreatmentLocation = o.TreatmentLocation
           AND tm.DepartmentType = o.DepartmentType
      WHERE o.DepartmentType = 'Type 1' AND o.Age IS NOT NULL AND o.total_attendances > 0)
SELECT Month, HBT, TreatmentLocation, Age,
       pct_ref_self_referral - avg(pct_ref_self_referral) OVER (PARTITION BY TreatmentLocation) AS self_ref_centred,
       weekend_pct - avg(weekend_pct) OVER (PARTITION BY TreatmentLocation) AS weekend_centred
FROM r
"""

FREQUENT_CELLS_CTE = f"""
fcells AS (SELECT YearEnd, HBT, DepartmentType, {AGE_SQL} AS Age, Sex, Deprivation,
                  CAST(coalesce(sum(OneAttendance), 0) AS BIGINT) AS one,
                  CAST(coalesce(sum(TwoAttendances), 0) AS BIGINT) AS two,
                  CAST(coalesce(sum(ThreeAttendances), 0) AS BIGINT) AS three,
                  CAST(coalesce(sum(FourAttendances), 0) AS BIGINT) AS four,
                  CAST(coalesce(sum(FivePlusAttendances), 0) AS BIGINT) AS five_plus
           FROM (SELECT DISTINCT * FROM ae_frequency) GROUP BY 1, 2, 3, 4, 5, 6),
ftable AS (SELECT YearEnd, HBT, DepartmentType, Age, Sex, Deprivation, five_plus AS frequent,
                  one + two + three + four AS not_frequent,
                  two + three + four + five_plus AS repeat_att, one AS not_repeat_att,
                  one + two + three + four + five_plus AS total_patients
           FROM fcells
           WHERE Age IS NOT NULL AND Sex IN ('Male', 'Female') AND Deprivation IN (1, 2, 3, 4, 5)
             AND HBT IS NOT NULL AND DepartmentType IS NOT NULL
             AND one + two + three + four + five_plus > 0)
"""

FREQUENT_TABLE_SQL = f"WITH {FREQUENT_CELLS_CTE} SELECT * FROM ftable"

FREQUENT_INDICATOR_TABLE_SQL = f"""
WITH {FREQUENT_CELLS_CTE}, {AREA_INDICATORS_CTE}
SELECT f.YearEnd, f.HBT, f.DepartmentType, f.Age, f.Sex, f.Deprivation, f.frequent,
       f.total_patients, a.Income_rate, a.EMERG, a.crime_rate, a.drive_GP
FROM ftable f LEFT JOIN area a ON a.HB = f.HBT AND a.Quintile = f.Deprivation
"""
