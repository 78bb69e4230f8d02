"""Reports on the fitted models: board ratios, effect curves, fits side by side, and all final models in one run."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edrates.models.additive import AdditiveFit, Smooth
from edrates.models.design import Factor, Interaction
from edrates.models.grouped import GroupedFit, fit_grouped
from edrates.operators.ids import row_numbers
from edrates.plans.additive_models import (AGE, INDICATORS, RATE_TERMS, SEASON, SEX, TIMING, admission_rows,
                                           attendance_rate_model, fit_admission, fit_rate, ladder_rows, rate_rows,
                                           report_fit)
from edrates.plans.catalog import Extracts
from edrates.plans.clean import _write_and_read
from edrates.plans.glm_models import (frequent_attender_glm, frequent_frame, frequent_indicator_model, indicator_frame,
                                      with_all_indicators)
from edrates.plans.hierarchical_models import (admission_hierarchical_model, fit_final, fit_hierarchical_rate,
                                               hierarchical_rows)
from edrates.plans.model_tables import admission_cohort, admission_outcome, risk_table

#: The board that others are compared with.
BASELINE_BOARD = "S08100031"
INDICATOR_TERMS = [AGE, SEX, *INDICATORS, *TIMING, Interaction("Age", "Sex")]
INDICATOR_NAMES = [t.name for t in INDICATORS]


def attendance_indicator_model(spark: SparkSession, rows: DataFrame, n_table: int) -> DataFrame:
    """Rate ratios per unit of each area indicator, in place of the quintile; ``n_table`` counts rows before nulls went."""
    fit = fit_rate(rows, 35, INDICATOR_TERMS)
    report_fit(spark, "attendance_indicator_model", fit, rows_dropped=n_table - fit.n)
    found = [tuple(r[c] for c in ("term", "estimate", "std_error", "ratio", "lower", "upper")) for r in fit.parametric()[1:]]
    return spark.createDataFrame(
        found, "term string, estimate double, std_error double, rate_ratio double, lower double, upper double")


def board_rate_ratios(spark: SparkSession, rows: DataFrame, names: DataFrame) -> DataFrame:
    """Boards ranked by adjusted attendance rate; the baseline board is 1."""
    boards = sorted(r.HBT for r in rows.select("HBT").where("HBT is not null").distinct().collect())
    boards.sort(key=lambda board: board != BASELINE_BOARD)
    fit = fit_rate(rows, terms=[*RATE_TERMS, Factor("HBT", tuple(boards))], randoms=())
    report_fit(spark, "board_rate_ratios", fit)
    found = {r["term"]: (r["ratio"], r["lower"], r["upper"]) for r in fit.parametric()}
    ratios = [(board, *found.get(f"HBT{board}", (1.0, 1.0, 1.0))) for board in boards]
    ratios.sort(key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    ranked = spark.createDataFrame([(*r, rank) for rank, r in enumerate(ratios, 1)],
                                   "HBT string, rate_ratio double, lower double, upper double, rank int")
    return ranked.join(names.select("HBT", "HBName"), "HBT", "left").select(
        "HBT", "HBName", "rate_ratio", "lower", "upper", "rank")


def board_map_table(boundaries: DataFrame, ratios: DataFrame) -> DataFrame:
    """Boundaries (``HBCode``, ``geometry`` as WKB...) with their boards' rate ratios, every board kept."""
    found = ratios.select(F.col("HBT").alias("HBCode"), "rate_ratio", "lower", "upper", "rank")
    return boundaries.join(found, "HBCode", "left")


def board_boundaries(x: Extracts) -> DataFrame:
    """The boards of the area table as a boundary layer without geometry, which the extracts don't hold."""
    return x.board_names().select(F.col("HBT").alias("HBCode"), "HBName", F.lit(None).cast("binary").alias("geometry"))


def _effects(label: str, fit: AdditiveFit) -> list[tuple]:
    """Curves of a fit's smooths and random walks, and its ranked random effects, with 95% bands."""
    design, out = fit.design, []
    bases = []
    for spec, lo, hi, z in design.smooths:
        grid = np.arange(math.ceil(lo), math.floor(hi) + 1, dtype=float) if spec.cyclic else np.linspace(lo, hi, 50)
        bases.append(([f"{v:g}" for v in grid], design.basis(spec, lo, hi, grid) @ z))
    bases += [([str(v) for v in levels], z) for _, levels, z in design.walks]
    for (at, basis), block in zip(bases, design.blocks):
        own = slice(block.start, block.stop)
        errors = np.sqrt(np.maximum(np.einsum("ij,jk,ik->i", basis, fit.vcov[own, own], basis), 0))
        out += [(label, block.label, x, float(e), float(s), float(e - 1.96 * s), float(e + 1.96 * s), None)
                for x, e, s in zip(at, basis @ fit.coef[own], errors)]
    for (_, levels), block in zip(design.randoms, design.blocks[len(bases):]):
        own = slice(block.start, block.stop)
        ranked = sorted(zip(-fit.coef[own], levels, np.sqrt(np.maximum(np.diag(fit.vcov)[own], 0))))
        out += [(label, block.label, str(level), float(-e), float(s), float(-e - 1.96 * s), float(-e + 1.96 * s), rank)
                for rank, (e, level, s) in enumerate(ranked, 1)]
    return out


_EFFECTS = ("model string, term string, x string, effect double, std_error double, lower double, upper double, rank int")


def ranked_levels(label: str, fit: GroupedFit, ascending: bool = False) -> DataFrame:
    """Effects of the levels that were eliminated from a fit, ranked, in the columns of ``_effects``."""
    effect = F.col("effect")
    ranked = row_numbers(fit.group.ranked(fit.vcov), [effect.asc() if ascending else effect.desc(), F.col("level")], "rank")
    reach = 1.96 * F.col("std_error")
    return ranked.select(F.lit(label).alias("model"), F.lit(f"s({fit.group.name})").alias("term"), F.col("level").alias("x"),
                         "effect", "std_error", (effect - reach).alias("lower"), (effect + reach).alias("upper"),
                         F.col("rank").cast("int").alias("rank"))


def partial_effects(spark: SparkSession, x: Extracts) -> DataFrame:
    """Trend, season and ranked site or board effects of the additive and the hierarchical models."""
    rates = rate_rows(x).persist()
    admissions = {"admission_binomial": fit_admission(admission_rows(x), False),
                  "admission_hierarchical": fit_final(hierarchical_rows(x))}
    try:
        out = _effects("attendance_rate", fit_rate(rates)) + _effects("attendance_rate_hierarchical", fit_hierarchical_rate(rates))
    finally:
        rates.unpersist()
    for label, fit in admissions.items():
        out += _effects(label, fit)
    curves = spark.createDataFrame(out, _EFFECTS)
    for label, fit in admissions.items():
        curves = curves.unionByName(ranked_levels(label, fit))
    return curves


def admission_effect_curves(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Trend, season and site effects of the final admission model on the logit scale, with 95% bands.

    ``rows`` are its model rows.  A trend value belongs to a month and is named by the
    days since the first month over 30, rounded; sites are ranked from the lowest
    effect on.
    """
    fit = fit_final(rows)
    report_fit(spark, "admission_effect_curves", fit)
    months = [r.Month for r in rows.select("Month").distinct().orderBy("Month").collect()]
    start = dt.date(months[0] // 100, months[0] % 100, 1) if months else None
    names = {str(m): str(round((dt.date(m // 100, m % 100, 1) - start).days / 30)) for m in months}
    kinds = {"f(Month)": "trend", "f(m_num)": "season"}
    curves = [(kinds[term], names[at] if kinds[term] == "trend" else f"{float(at):g}", mean, lower, upper, None)
              for _, term, at, mean, _, lower, upper, _ in _effects("", fit)]
    sites = ranked_levels("", fit, ascending=True)
    return spark.createDataFrame(curves, "effect string, level string, mean double, lower double, upper double, rank int").unionByName(
        sites.select(F.lit("site").alias("effect"), F.col("x").alias("level"), F.col("effect").alias("mean"), "lower", "upper", "rank"))


def compare_fits(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """The rate model fitted in two ways, joined on term: board effects as columns of one system, or eliminated from it.

    Smooth and board effects have their effective df, other terms one each.
    """
    rows = rows.persist()
    try:
        fits = {"whole": fit_rate(rows),
                "eliminated": fit_grouped(rows, "NumberOfAttendances", RATE_TERMS, [Smooth("t", k=40), SEASON], "HBT",
                                          family="negbin", offset="log_pop")}
    finally:
        rows.unpersist()
    columns = ("estimate", "std_error", "ratio", "lower", "upper", "edf")
    tables = [{r["term"]: {"edf": 1.0, **r} for r in fit.parametric() + fit.smooth_table()} for fit in fits.values()]
    found = [(term, *[table[term].get(c) for table in tables for c in columns]) for term in tables[0]]
    return spark.createDataFrame(found, "term string, " + ", ".join(f"{c}_{m} double" for m in fits for c in columns))


def model_report(spark: SparkSession, x: Extracts) -> DataFrame:
    """Fit the five final models, write each ratio table, and count the rows and events behind each."""
    risk = _write_and_read(spark, risk_table(x), "risk_table")
    frequent = _write_and_read(spark, frequent_frame(x), "frequent_table")
    by_indicator = _write_and_read(spark, indicator_frame(x), "frequent_indicator_table")
    admissions = _write_and_read(spark, hierarchical_rows(x), "admission_rows")
    rates, with_indicators = rate_rows(x, risk), ladder_rows(x, INDICATOR_NAMES, risk)
    models = [
        ("attendance_rate_model", risk, rates, "NumberOfAttendances", attendance_rate_model(spark, rates)),
        ("attendance_indicator_model", risk, with_indicators, "NumberOfAttendances",
         attendance_indicator_model(spark, with_indicators, risk.where("population > 0").count())),
        ("admission_hierarchical_model", admission_cohort(admission_outcome(x.discharge_rows())), admissions, "admitted",
         admission_hierarchical_model(spark, admissions)),
        ("frequent_attender_glm", frequent, frequent, "frequent", frequent_attender_glm(spark, frequent)),
        ("frequent_indicator_model", by_indicator, with_all_indicators(by_indicator), "frequent",
         frequent_indicator_model(spark, by_indicator)),
    ]
    out = []
    for name, table, fitted, outcome, ratios in models:
        _write_and_read(spark, ratios, name)
        n_rows, (n_fitted, events) = table.count(), fitted.agg(F.count(F.lit(1)), F.sum(outcome)).first()
        out.append((name, n_rows, n_fitted, n_rows - n_fitted, events or 0))
    return spark.createDataFrame(out, "model string, n_rows long, n_fitted long, n_dropped long, events long")


# ---------------------------------------------------------------- jobs

def attendance_indicator_model_job(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts.of(spark, root)
    risk = _write_and_read(spark, risk_table(x), "risk_table")
    return attendance_indicator_model(spark, ladder_rows(x, INDICATOR_NAMES, risk), risk.where("population > 0").count())


def board_rate_ratios_job(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts.of(spark, root)
    return board_rate_ratios(spark, _write_and_read(spark, rate_rows(x), "rate_rows"), x.board_names())


def board_map_table_job(spark: SparkSession, root: str) -> DataFrame:
    return board_map_table(board_boundaries(Extracts.of(spark, root)), board_rate_ratios_job(spark, root))


def partial_effects_job(spark: SparkSession, root: str) -> DataFrame:
    return partial_effects(spark, Extracts.of(spark, root))


def admission_effect_curves_job(spark: SparkSession, root: str) -> DataFrame:
    return admission_effect_curves(spark, _write_and_read(spark, hierarchical_rows(Extracts.of(spark, root)), "admission_rows"))


def compare_fits_job(spark: SparkSession, root: str) -> DataFrame:
    return compare_fits(spark, rate_rows(Extracts.of(spark, root)))


def model_report_job(spark: SparkSession, root: str) -> DataFrame:
    return model_report(spark, Extracts.of(spark, root))
