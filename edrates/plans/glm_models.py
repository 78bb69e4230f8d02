"""Logistic models of frequent attendance and admission, as query jobs.

Frequent attendance: five or more attendances in the snapshot year out of all
patients of a cell (or two or more, for the sensitivity fit).  Admission:
attendances admitted to the same hospital out of all attendances of a site
cell.  Every fit runs the distributed IRLS of ``edrates.models.glm``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from edrates.models.design import Factor, Interaction, Numeric
from edrates.models.glm import cell_diagnostics, coefficient_frame, fit_binomial
from edrates.models.special import f_upper
from edrates.plans.catalog import Extracts
from edrates.plans.clean import _write_and_read
from edrates.plans.indicators import area_indicators
from edrates.plans.model_tables import admission_outcome, frequent_indicator_table, frequent_table
from edrates.schemas import AGE_BANDS, QUINTILES
from edrates.sources.sinks import write_report

AGE = Factor("Age", tuple(AGE_BANDS))
DEP = Factor("Deprivation", tuple(QUINTILES))
SEX = Factor("Sex")
BOARD = Factor("HBT")
DEPT = Factor("DepartmentType")
AGE_BY_DEP = Interaction("Age", "Deprivation")

BASELINE_TERMS = [AGE, SEX, DEP]
FINAL_TERMS = [AGE, DEP, SEX, BOARD, DEPT, AGE_BY_DEP]
AREA_INDICATORS = ["Income_rate", "EMERG", "crime_rate", "drive_GP"]
SENSITIVITY_TERMS = [AGE, DEP, SEX, BOARD, DEPT]
LADDER = [("m0", [AGE, SEX, DEP]), ("m1", [AGE, SEX, DEP, BOARD]),
          ("m2", [AGE, SEX, DEP, BOARD, DEPT]), ("m3", [AGE, DEP, SEX, BOARD, DEPT, AGE_BY_DEP])]
CELL_KEY = ["HBT", "DepartmentType", "Age", "Sex", "Deprivation"]


def frequent_frame(x: Extracts) -> DataFrame:
    """Model rows of the frequent-attender table (valid cells with patients)."""
    return frequent_table(x.frequency())


def report_dropped_cells(x: Extracts) -> int:
    """Write how many snapshot cells with patients lack a model value (one aggregation)."""
    freq = x.frequency()
    valid = (F.col("Age").isNotNull() & F.col("Sex").isin("Male", "Female")
             & F.col("Deprivation").isin(QUINTILES) & F.col("HBT").isNotNull()
             & F.col("DepartmentType").isNotNull())
    row = freq.where(F.col("total_patients") > 0).agg(
        F.count_if(~F.coalesce(valid, F.lit(False))).alias("dropped")).first()
    write_report(x.spark, "frequent_attender_cells", {"cells_dropped_for_nulls": int(row["dropped"])})
    return int(row["dropped"])


def frequent_attender_glm(spark: SparkSession, table: DataFrame) -> DataFrame:
    """Final quasibinomial model of 5+ attendance: age by quintile, sex, board, department type."""
    fit = fit_binomial(table, "frequent", "total_patients", FINAL_TERMS)
    write_report(spark, "frequent_attender_glm", {"finished": int(fit.converged), "passes": fit.iterations, "rows_fitted": fit.n})
    return coefficient_frame(spark, fit, True, ["term", "estimate", "std_error", "statistic",
                                                "p_value", "odds_ratio", "lower", "upper"])


def with_all_indicators(table: DataFrame) -> DataFrame:
    """Rows that have every area indicator."""
    return table.dropna(subset=AREA_INDICATORS)


def frequent_indicator_model(spark: SparkSession, table: DataFrame) -> DataFrame:
    """Quasibinomial model of 5+ attendance on area indicators in place of the quintile, and a report of dropped cells."""
    rows = with_all_indicators(table)
    fit = fit_binomial(rows, "frequent", "total_patients", [AGE, SEX, *map(Numeric, AREA_INDICATORS), BOARD, DEPT])
    write_report(spark, "frequent_indicator_model",
                 {"finished": int(fit.converged), "rows_fitted": fit.n, "rows_dropped": table.count() - fit.n})
    return coefficient_frame(spark, fit, True, ["term", "estimate", "std_error", "odds_ratio", "lower", "upper"])


def frequent_glm_baseline(spark: SparkSession, table: DataFrame) -> DataFrame:
    """Age, sex and quintile model of 5+ attendance, binomial and quasibinomial errors."""
    fit = fit_binomial(table, "frequent", "total_patients", BASELINE_TERMS)
    cols = ["estimate", "std_error", "odds_ratio", "lower", "upper"]
    rows = [(fam, r["term"], *[r[c] for c in cols])
            for fam, quasi in (("binomial", False), ("quasibinomial", True))
            for r in fit.table(quasi)]
    schema = StructType([StructField("family", StringType()), StructField("term", StringType())]
                        + [StructField(c, DoubleType()) for c in cols])
    return spark.createDataFrame(rows, schema)


def frequent_dispersion(spark: SparkSession, table: DataFrame) -> DataFrame:
    """Deviance and Pearson dispersion of the baseline and final binomial models."""
    rows = []
    for name, terms in (("baseline", BASELINE_TERMS), ("final", FINAL_TERMS)):
        fit = fit_binomial(table, "frequent", "total_patients", terms)
        df = fit.df_residual
        rows.append((name, fit.deviance, df, fit.deviance / df if df > 0 else None,
                     fit.pearson / df if df > 0 else None))
    schema = StructType([StructField("model", StringType()), StructField("deviance", DoubleType()),
                         StructField("df_residual", LongType()), StructField("ratio", DoubleType()),
                         StructField("pearson_phi", DoubleType())])
    return spark.createDataFrame(rows, schema)


def frequent_nested_f_test(spark: SparkSession, table: DataFrame) -> DataFrame:
    """F tests along the ladder adding board, department type and the age-quintile interaction."""
    fits = [(name, fit_binomial(table, "frequent", "total_patients", terms)) for name, terms in LADDER]
    rows = []
    for (_, small), (name, large) in zip(fits, fits[1:]):
        ddf = large.rank - small.rank
        ddev = small.deviance - large.deviance
        phi = large.phi
        f = (ddev / ddf) / phi if ddf > 0 else None
        rows.append((name, ddf, ddev, phi, f,
                     f_upper(f, ddf, large.df_residual) if f is not None else None))
    schema = StructType([StructField("model", StringType()), StructField("delta_df", LongType()),
                         StructField("delta_deviance", DoubleType()), StructField("phi", DoubleType()),
                         StructField("F", DoubleType()), StructField("p_value", DoubleType())])
    return spark.createDataFrame(rows, schema)


def frequent_influence(table: DataFrame) -> DataFrame:
    """Residuals, leverage and Cook's distance of every cell under the final model."""
    fit = fit_binomial(table, "frequent", "total_patients", FINAL_TERMS)
    return cell_diagnostics(table, fit, "frequent", "total_patients", CELL_KEY).select(
        *CELL_KEY, "mu", "pearson_residual", "deviance_residual", "leverage", "std_residual",
        "cooks_distance")


def board_effect_ranking(spark: SparkSession, table: DataFrame, boards: DataFrame) -> DataFrame:
    """Boards ranked by adjusted odds of 5+ attendance; the baseline board is 1."""
    fit = fit_binomial(table, "frequent", "total_patients", FINAL_TERMS)
    by_term = {r["term"]: r for r in fit.table(True)}
    levels = fit.design.factors["HBT"]
    rows = [(levels[0], 1.0, 1.0, 1.0)] if levels else []
    for lv in levels[1:]:
        r = by_term.get(f"HBT{lv}", {})
        rows.append((lv, r.get("odds_ratio"), r.get("lower"), r.get("upper")))
    est = sorted([r for r in rows if r[1] is not None], key=lambda r: (-r[1], r[0]))
    rest = sorted([r for r in rows if r[1] is None], key=lambda r: r[0])
    ranked = [(*r, i) for i, r in enumerate(est + rest, start=1)]
    schema = StructType([StructField("HBT", StringType()), StructField("odds_ratio", DoubleType()),
                         StructField("lower", DoubleType()), StructField("upper", DoubleType()),
                         StructField("rank", IntegerType())])
    out = spark.createDataFrame(ranked, schema)
    return out.join(boards.select("HBT", "HBName"), "HBT", "left").select(
        "HBT", "HBName", "odds_ratio", "lower", "upper", "rank")


def frequent_outcome_sensitivity(spark: SparkSession, table: DataFrame) -> DataFrame:
    """Odds ratios for 5+ and 2+ outcomes under one specification, joined on term."""
    parts = []
    for outcome, suffix in (("frequent", "5plus"), ("repeat_att", "2plus")):
        fit = fit_binomial(table, outcome, "total_patients", SENSITIVITY_TERMS)
        parts.append(coefficient_frame(spark, fit, True, ["term", "odds_ratio", "lower", "upper"])
                     .withColumnsRenamed({"odds_ratio": f"or_{suffix}", "lower": f"lower_{suffix}",
                                          "upper": f"upper_{suffix}"}))
    return parts[0].join(parts[1], "term", "full").select(
        "term", "or_5plus", "lower_5plus", "upper_5plus", "or_2plus", "lower_2plus", "upper_2plus")


def admission_glm_closed_form(spark: SparkSession, discharge_rows: DataFrame) -> DataFrame:
    """Binomial model of same-hospital admission on age band and department type."""
    rows = admission_outcome(discharge_rows).where(
        F.col("Age").isNotNull() & (F.col("total_attendances") > 0))
    fit = fit_binomial(rows, "admitted", "total_attendances", [AGE, DEPT])
    ratio = fit.deviance / fit.df_residual if fit.df_residual > 0 else None
    return coefficient_frame(spark, fit, False, ["term", "estimate", "std_error", "odds_ratio",
                                                 "lower", "upper"]).withColumn(
        "deviance_ratio", F.lit(ratio).cast("double"))


# ---------------------------------------------------------------- jobs

def frequent_attender_glm_job(spark: SparkSession, root: str) -> DataFrame:
    """Fit the final frequent-attender model and write its coefficient table."""
    x = Extracts.of(spark, root)
    report_dropped_cells(x)
    coefs = frequent_attender_glm(spark, frequent_frame(x))
    return _write_and_read(spark, coefs, "frequent_attender_glm")


def indicator_frame(x: Extracts) -> DataFrame:
    return frequent_indicator_table(frequent_frame(x), area_indicators(x.raw("zone_indicators"), x.raw("zone_lookup")))


def frequent_indicator_model_job(spark: SparkSession, root: str) -> DataFrame:
    return frequent_indicator_model(spark, indicator_frame(Extracts.of(spark, root)))


def frequent_glm_baseline_job(spark: SparkSession, root: str) -> DataFrame:
    return frequent_glm_baseline(spark, frequent_frame(Extracts.of(spark, root)))


def frequent_dispersion_job(spark: SparkSession, root: str) -> DataFrame:
    return frequent_dispersion(spark, frequent_frame(Extracts.of(spark, root)))


def frequent_nested_f_test_job(spark: SparkSession, root: str) -> DataFrame:
    return frequent_nested_f_test(spark, frequent_frame(Extracts.of(spark, root)))


def frequent_influence_job(spark: SparkSession, root: str) -> DataFrame:
    return frequent_influence(frequent_frame(Extracts.of(spark, root)))


def board_effect_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts.of(spark, root)
    return board_effect_ranking(spark, frequent_frame(x), x.board_names())


def frequent_outcome_sensitivity_job(spark: SparkSession, root: str) -> DataFrame:
    return frequent_outcome_sensitivity(spark, frequent_frame(Extracts.of(spark, root)))


def admission_glm_closed_form_job(spark: SparkSession, root: str) -> DataFrame:
    return admission_glm_closed_form(spark, Extracts.of(spark, root).discharge_rows())
