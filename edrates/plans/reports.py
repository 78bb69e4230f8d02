"""Report entry points: the descriptive report and the model-table build.

Both prepare the cleaned extracts once, run their queries on the prepared
rows and write one table per result into a fresh folder of the run, so a run
never removes earlier output and reruns give the same tables.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from edrates.plans import activity, areas, attendance, frequency, population
from edrates.plans.catalog import PreparedExtracts
from edrates.plans.model_tables import (ADMISSION_KEY, FREQUENT_KEY, RISK_KEY,
                                        ADMISSION_CONTEXT, admission_base, assert_frequent_table, by_definition,
                                        frequent_indicator_table, frequent_table, report_table,
                                        risk_table)
from edrates.plans.indicators import area_indicators
from edrates.session import new_output_dir

log = logging.getLogger(__name__)

#: The descriptive queries of the report, in report order.
DESCRIPTIVE_QUERIES = {
    "seasonal_totals": attendance.seasonal_totals_job,
    "monthly_trend": attendance.monthly_trend_job,
    "totals_by_sex": attendance.totals_by_sex_job,
    "totals_by_deprivation": attendance.totals_by_deprivation_job,
    "totals_by_age": attendance.totals_by_age_job,
    "deprivation_mix_by_age": attendance.deprivation_mix_by_age_job,
    "cell_count_distribution": attendance.cell_count_distribution_job,
    "activity_coverage": activity.activity_coverage_job,
    "site_weeks_reported": activity.site_weeks_reported_job,
    "site_weekly_average": activity.site_weekly_average_job,
    "top_sites_trend": activity.top_sites_trend_job,
    "population_structure": population.population_structure_job,
    "age_sex_rates": attendance.age_sex_rates_job,
    "board_rates": attendance.board_rates_job,
    "referral_totals": activity.referral_totals_job,
    "top_sites_referral_mix": activity.top_sites_referral_mix_job,
    "discharge_totals": activity.discharge_totals_job,
    "admission_rate_trend": activity.admission_rate_trend_job,
    "admission_rate_by_department": activity.admission_rate_by_department_job,
    "admission_rate_by_age": activity.admission_rate_by_age_job,
    "admission_rate_overall": activity.admission_rate_overall_job,
    "frequency_distribution": frequency.frequency_distribution_job,
    "frequency_mix": frequency.frequency_mix_job,
    "frequent_rate_by_group": frequency.frequent_rate_by_group_job,
    "frequent_rate_overall": frequency.frequent_rate_overall_job,
    "day_hour_matrix": activity.day_hour_matrix_job,
    "out_of_hours_share": activity.out_of_hours_share_job,
    "weekday_weekend_average": activity.weekday_weekend_average_job,
    "weekend_share": activity.weekend_share_job,
    "indicator_means": areas.indicator_means_job,
    "indicator_correlations": areas.indicator_correlations_job,
    "indicator_spread": areas.indicator_spread_job,
    "board_indicator_ranking": areas.board_indicator_ranking_job,
    "quintile_gaps": areas.quintile_gaps_job,
}

_COUNT_SCHEMA = StructType([StructField("query", StringType()), StructField("n_rows", LongType())])


def descriptive_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean the extracts once, run every descriptive query and write each result.

    Returns one row per query with the row count of the table written under
    ``out_dir`` (a fresh folder under the shared folder by default).  Each run writes
    ``run=<id>/<query>``; the last row by ``written`` in the ``runs`` table there names
    the current run, so a rerun replaces the report without deleting anything.
    """
    base = out_dir or new_output_dir(spark, "descriptive_report")
    run = uuid.uuid4().hex[:12]
    out = f"{base}/run={run}"
    prepared = PreparedExtracts(spark, root, f"{out}/_prepared")
    counts = []
    for name, job in DESCRIPTIVE_QUERIES.items():
        path = f"{out}/{name}"
        job(spark, prepared).write.mode("errorifexists").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    spark.sql(f"SELECT '{run}' AS run, current_timestamp() AS written").write.mode("append").parquet(f"{base}/runs")
    log.info("descriptive report written to %s", out)
    return spark.createDataFrame(counts, _COUNT_SCHEMA)


def model_tables_build(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build, check and write the rate, admission (narrow, broad) and frequent-attender tables.

    Fails when the population join matches a key twice, when a frequent cell
    has no patients, or when the narrow and broad admission tables differ in
    rows.  Returns row count, distinct key count and main total per table.
    """
    out = out_dir or new_output_dir(spark, "model_tables")
    x = PreparedExtracts(spark, root, f"{out}/_prepared")
    freq = frequent_table(x.frequency())
    assert_frequent_table(freq)
    admission_path = f"{out}/admission_base"
    admission_base(x).write.mode("errorifexists").parquet(admission_path)
    admission = spark.read.parquet(admission_path)
    tables = {
        "risk": (risk_table(x), RISK_KEY, "NumberOfAttendances",
                 ["population", "Income_rate", "oohours_pct", "pct_ref_self_referral", "HBName"]),
        "admission_narrow": (by_definition(admission, "narrow"), ADMISSION_KEY, "total_attendances",
                             ADMISSION_CONTEXT),
        "admission_broad": (by_definition(admission, "broad"), ADMISSION_KEY, "total_attendances",
                            ADMISSION_CONTEXT),
        "frequent": (freq, FREQUENT_KEY, "total_patients", []),
        "frequent_indicators": (
            frequent_indicator_table(freq, area_indicators(x.raw("zone_indicators"),
                                                           x.raw("zone_lookup"))),
            FREQUENT_KEY, "total_patients", ["Income_rate", "EMERG", "crime_rate", "drive_GP"]),
    }
    rows = []
    for name, (table, key, measure, context) in tables.items():
        path = f"{out}/{name}"
        table.write.mode("errorifexists").parquet(path)
        written = spark.read.parquet(path)
        if context:
            report_table(written, key, context, name)
        stats = written.agg(F.count(F.lit(1)).alias("n"), F.sum(measure).alias("t")).first()
        n_keys = written.select(*key).distinct().count()
        rows.append((name, stats["n"], n_keys, stats["t"]))
    n = {r[0]: r[1] for r in rows}
    if n["admission_narrow"] != n["admission_broad"]:
        raise ValueError("narrow and broad admission tables differ in rows")
    schema = StructType([StructField("table_name", StringType()), StructField("n_rows", LongType()),
                         StructField("n_keys", LongType()), StructField("total", LongType())])
    return spark.createDataFrame(rows, schema)


def descriptive_report_job(spark: SparkSession, root: str) -> DataFrame:
    return descriptive_report(spark, root)


def model_tables_build_job(spark: SparkSession, root: str) -> DataFrame:
    return model_tables_build(spark, root)




# ---------------------------------------------------------------- reference SQL

def _descriptive_sql() -> str:
    from edrates.plans import activity as a, areas as r, attendance as t, frequency as f
    from edrates.plans import population as p
    sql = {}
    for name in DESCRIPTIVE_QUERIES:
        for mod in (t, a, f, r, p):
            const = getattr(mod, f"{name.upper()}_SQL", None)
            if const:
                sql[name] = const
                break
    return " UNION ALL ".join(f"SELECT '{n}' AS query, count(*) AS n_rows FROM ({s})"
                              for n, s in sql.items())


DESCRIPTIVE_REPORT_SQL = _descriptive_sql()


def _model_tables_sql() -> str:
    from edrates.plans.model_tables import (ADMISSION_TABLE_SQL, FREQUENT_INDICATOR_TABLE_SQL,
                                            FREQUENT_TABLE_SQL, RISK_TABLE_SQL)
    broad = ADMISSION_TABLE_SQL.replace(
        "o.admitted, o.not_admitted,",
        "o.admitted_broad AS admitted, o.total_attendances - o.admitted_broad AS not_admitted,")
    parts = [("risk", RISK_TABLE_SQL, "Month, HBT, Age, Sex, Deprivation", "NumberOfAttendances"),
             ("admission_narrow", ADMISSION_TABLE_SQL,
              "Month, HBT, TreatmentLocation, DepartmentType, Age", "total_attendances"),
             ("admission_broad", broad,
              "Month, HBT, TreatmentLocation, DepartmentType, Age", "total_attendances"),
             ("frequent", FREQUENT_TABLE_SQL,
              "YearEnd, HBT, DepartmentType, Age, Sex, Deprivation", "total_patients"),
             ("frequent_indicators", FREQUENT_INDICATOR_TABLE_SQL,
              "YearEnd, HBT, DepartmentType, Age, Sex, Deprivation", "total_patients")]
    return " UNION ALL ".join(
        f"SELECT '{n}' AS table_name, count(*) AS n_rows, "
        f"(SELECT count(*) FROM (SELECT DISTINCT {k} FROM ({s}))) AS n_keys, "
        f"CAST(sum({m}) AS BIGINT) AS total FROM ({s})" for n, s, k, m in parts)


MODEL_TABLES_BUILD_SQL = _model_tables_sql()
