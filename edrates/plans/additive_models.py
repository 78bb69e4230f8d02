"""Penalised additive models of admission and of attendance rates, as query jobs.

Admission: attendances admitted to the same hospital out of all attendances of
a site cell, with age band and department type, a smooth trend in ``t``
(months since the first month), a cyclic season over the month number and a
random site effect; binomial, and quasibinomial with the scale estimated.

Attendance rate: monthly attendances of a board, age, sex and quintile cell,
negative binomial with a log-population offset, age by sex and age by quintile
terms, out-of-hours and weekend shares, trend, season and a random board effect.
"""

from __future__ import annotations

from collections.abc import Sequence

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from edrates.functions import month_start
from edrates.models.additive import AdditiveFit, Random, Smooth, _family_parts, fit_additive
from edrates.models.design import Factor, Interaction, Numeric
from edrates.models.grouped import GroupedFit, fit_grouped, with_effects
from edrates.operators.ids import row_numbers
from edrates.plans.catalog import Extracts
from edrates.plans.model_tables import admission_outcome, risk_table
from edrates.schemas import AGE_BANDS, QUINTILES
from edrates.sources.sinks import write_report

AGE = Factor("Age", tuple(AGE_BANDS))
DEPT = Factor("DepartmentType")
SEX = Factor("Sex")
DEP = Factor("Deprivation", tuple(QUINTILES))
SITE = "TreatmentLocation"
SEASON = Smooth("m_num", k=12, cyclic=True, lower=1.0, upper=12.0)


def admission_rows(x: Extracts, type1_only: bool = False) -> DataFrame:
    """Known-age admission cells with positive totals, with month number."""
    rows = admission_outcome(x.discharge_rows()).where(
        F.col("Age").isNotNull() & (F.col("total_attendances") > 0))
    if type1_only:
        rows = rows.where(F.col("DepartmentType") == "Type 1")
    return rows.withColumn("m_num", F.month(month_start("Month")).cast("double"))


def fit_admission(rows: DataFrame, quasi: bool, type1_only: bool = False,
                  trend_k: int = 30) -> GroupedFit:
    terms = [AGE] if type1_only else [AGE, DEPT]
    return fit_grouped(rows, "admitted", terms, [Smooth("t", k=trend_k), SEASON], SITE,
                       trials="total_attendances", quasi=quasi)


def rate_rows(x: Extracts, table: DataFrame | None = None) -> DataFrame:
    """Rate-model rows: positive population and complete context, with log offset.

    ``table`` is the rate table if it has been built already.
    """
    t = risk_table(x) if table is None else table
    return (t.where((F.col("population") > 0) & F.col("oohours_pct").isNotNull()
                    & F.col("weekend_pct").isNotNull())
            .withColumns({"log_pop": F.log(F.col("population").cast("double")),
                          "m_num": F.col("m_num").cast("double")}))


RATE_TERMS = [AGE, SEX, DEP, Numeric("oohours_pct"), Numeric("weekend_pct"),
              Interaction("Age", "Sex"), Interaction("Age", "Deprivation")]


def fit_rate(rows: DataFrame, trend_k: int = 40, terms: Sequence = tuple(RATE_TERMS),
             randoms: Sequence[Random] = (Random("HBT"),), **options) -> AdditiveFit:
    return fit_additive(rows, "NumberOfAttendances", terms, [Smooth("t", k=trend_k), SEASON], randoms,
                        offset="log_pop", **{"family": "negbin", **options})


def report_fit(spark: SparkSession, name: str, fit: AdditiveFit, **measures: int) -> None:
    """Write whether a fit finished, its passes and rows, and further ``measures``."""
    write_report(spark, name, {"finished": int(fit.converged), "passes": fit.passes, "rows_fitted": fit.n, **measures})


_COEF = StructType([StructField("model", StringType()), StructField("term", StringType())]
                   + [StructField(c, DoubleType()) for c in ("estimate", "std_error", "statistic",
                                                             "p_value", "ratio", "lower", "upper")])


def _coef_rows(label: str, fit: AdditiveFit) -> list[tuple]:
    return [(label, r["term"], r["estimate"], r["std_error"], r["statistic"], r["p_value"],
             r["ratio"], r["lower"], r["upper"]) for r in fit.parametric()]


def admission_additive_model(spark: SparkSession, x: Extracts) -> DataFrame:
    """Odds ratios of age band and department type, binomial and quasibinomial additive fits."""
    rows = admission_rows(x).persist()
    out = []
    try:
        for label, quasi in (("binomial", False), ("quasibinomial", True)):
            out += _coef_rows(label, fit_admission(rows, quasi))
    finally:
        rows.unpersist()
    return spark.createDataFrame(out, _COEF).withColumnRenamed("ratio", "odds_ratio")


def admission_overdispersion(spark: SparkSession, x: Extracts) -> DataFrame:
    """Deviance over residual effective df for the four admission additive fits."""
    out = []
    cells = admission_rows(x).persist()
    try:
        for spec, type1 in (("all_departments", False), ("type1", True)):
            rows = cells.where(F.col("DepartmentType") == "Type 1") if type1 else cells
            for family, quasi in (("binomial", False), ("quasibinomial", True)):
                fit = fit_admission(rows, quasi, type1)
                out.append((spec, family, fit.deviance, fit.df_residual,
                            fit.deviance / fit.df_residual, fit.pearson / fit.df_residual,
                            fit.edf_total))
    finally:
        cells.unpersist()
    schema = StructType([StructField("specification", StringType()),
                         StructField("family", StringType())]
                        + [StructField(c, DoubleType()) for c in (
                            "deviance", "df_residual", "ratio", "pearson_phi", "edf")])
    return spark.createDataFrame(out, schema)


def smooth_summary(spark: SparkSession, x: Extracts) -> DataFrame:
    """Effective df and smoothing parameter per smooth term, with scale and theta rows."""
    out = []
    admissions = admission_rows(x).persist()
    try:
        fits = [("admission_binomial", fit_admission(admissions, False)),
                ("admission_quasibinomial", fit_admission(admissions, True))]
    finally:
        admissions.unpersist()
    fits.append(("attendance_rate", fit_rate(rate_rows(x))))
    for label, fit in fits:
        for r in fit.smooth_table():
            out.append((label, r["term"], r["edf"], r["lambda"], r["n_coef"]))
        out.append((label, "scale", None, fit.phi, None))
        if fit.theta is not None:
            out.append((label, "theta", None, fit.theta, None))
    schema = StructType([StructField("model", StringType()), StructField("term", StringType()),
                         StructField("edf", DoubleType()), StructField("value", DoubleType()),
                         StructField("n_coef", IntegerType())])
    return spark.createDataFrame(out, schema)


def _row_diagnostics(rows: DataFrame, fit: AdditiveFit, response: str, keys: list[str],
                     trials: str | None = None, offset: str | None = None) -> DataFrame:
    design, beta, family, theta = fit.design, fit.coef, fit.family, fit.theta
    key_fields = [f for f in rows.schema.fields if f.name in keys]
    schema = StructType(key_fields + [StructField(c, DoubleType()) for c in (
        "fitted", "response", "deviance_residual", "pearson_residual")])

    def diag(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            xm = design.matrix(pdf)
            y = pdf[response].to_numpy(dtype=float)
            m = pdf[trials].to_numpy(dtype=float) if trials else np.ones(len(pdf))
            off = pdf[offset].to_numpy(dtype=float) if offset else np.zeros(len(pdf))
            mean, w, _, dev, pear, _ = _family_parts(family, y, m, xm @ beta + pdf["group_effect"].to_numpy() + off, theta)
            res = pdf[keys].copy()
            res["fitted"] = mean / m if trials else mean
            res["response"] = y / m if trials else y
            res["deviance_residual"] = np.sign(y - mean) * np.sqrt(np.maximum(dev, 0))
            res["pearson_residual"] = np.sign(y - mean) * np.sqrt(pear)
            yield res[[f.name for f in schema.fields]]

    cols = list(dict.fromkeys(keys + [response] + ([trials] if trials else [])
                              + ([offset] if offset else []) + design.inputs
                              + ([fit.group.name] if isinstance(fit, GroupedFit) else [])))
    return with_effects(rows.select(*cols), fit).mapInPandas(diag, schema)


RESIDUAL_BINS = 50


def _quantiles_and_bins(diag: DataFrame) -> DataFrame:
    """Add each deviance residual's normal quantile (Q-Q plot) and its bar of the model's histogram."""
    ranked = row_numbers(diag, ["model", "deviance_residual"], "_rank")
    inv = np.vectorize(NormalDist().inv_cdf, otypes=[float])

    @F.pandas_udf(DoubleType())
    def normal_quantile(p: pd.Series) -> pd.Series:
        return pd.Series(inv(p.to_numpy(dtype=float)))

    residual = F.col("deviance_residual")
    per_model = ranked.groupBy("model").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_rank").alias("_first"), F.min(residual).alias("_low"),
        ((F.max(residual) - F.min(residual)) / RESIDUAL_BINS).alias("_width"))
    place = F.least(F.floor((residual - F.col("_low")) / F.nullif("_width", F.lit(0.0))), F.lit(RESIDUAL_BINS - 1))
    rows = (ranked.join(F.broadcast(per_model), "model")
            .withColumn("theoretical_quantile", normal_quantile((F.col("_rank") - F.col("_first") + 0.5) / F.col("_n")))
            .withColumn("bin", F.coalesce(place, F.lit(0)).cast("int"))
            .withColumn("bin_start", F.col("_low") + F.col("bin") * F.col("_width")))
    bars = rows.groupBy("model", "bin").agg(F.count(F.lit(1)).alias("bin_rows"))  # 50 rows a model
    return rows.join(F.broadcast(bars), ["model", "bin"])


def residual_diagnostics(x: Extracts) -> DataFrame:
    """Per-row fitted values, responses, residuals and Q-Q points of the additive fits."""
    # the fits read these rows, and so do the residuals, twice when they are sorted; then a checkpoint holds them
    adm, rate = admission_rows(x).persist(), rate_rows(x).persist()
    try:
        a_fit = fit_admission(adm, False)
        a = _row_diagnostics(adm.withColumn("cell", F.concat_ws("|", "Month", "TreatmentLocation",
                                                              "DepartmentType", "Age")),
                             a_fit, "admitted", ["cell"], trials="total_attendances")
        r_fit = fit_rate(rate)
        r = _row_diagnostics(rate.withColumn("cell", F.concat_ws("|", "Month", "HBT", "Age", "Sex",
                                                               "Deprivation")),
                             r_fit, "NumberOfAttendances", ["cell"], offset="log_pop")
        both = (a.withColumn("model", F.lit("admission_binomial"))
                .unionByName(r.withColumn("model", F.lit("attendance_rate"))))
        return _quantiles_and_bins(both).select("model", "cell", "fitted", "response", "deviance_residual", "pearson_residual",
                                                "theoretical_quantile", "bin", "bin_start", "bin_rows")
    finally:
        adm.unpersist()
        rate.unpersist()


def attendance_rate_model(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rate ratios of the negative-binomial additive attendance-rate model."""
    fit = fit_rate(rows)
    report_fit(spark, "attendance_rate_model", fit)
    return spark.createDataFrame(_coef_rows("attendance_rate", fit), _COEF).withColumnRenamed(
        "ratio", "rate_ratio")


def predict_rates(spark: SparkSession, x: Extracts) -> DataFrame:
    """Predicted attendances per 10,000 over age, sex and quintile at typical values, averaged.

    Shares are at their means, time at its median, the season at June and the
    board effect at the first board; the grid's predictions are then averaged
    by age and quintile and by age and sex.
    """
    rows = rate_rows(x).persist()
    try:
        fit = fit_rate(rows)
        typical = rows.agg(F.avg("oohours_pct").alias("ooh"), F.avg("weekend_pct").alias("wkd"),
                           F.percentile("t", F.lit(0.5)).alias("t")).first()
    finally:
        rows.unpersist()
    d = fit.design
    levels = {n: d.param.factors[n] for n in ("Age", "Sex", "Deprivation")}
    board = d.randoms[0][1][0]
    grid = pd.DataFrame([(a, s, q) for a in levels["Age"] for s in levels["Sex"]
                         for q in levels["Deprivation"]], columns=["Age", "Sex", "Deprivation"])
    grid["oohours_pct"], grid["weekend_pct"] = typical["ooh"], typical["wkd"]
    grid["t"], grid["m_num"], grid["HBT"] = typical["t"], 6.0, board
    pred = np.exp(d.matrix(grid) @ fit.coef + math.log(10000.0))
    grid["predicted"] = pred
    out = []
    for by, cols in (("age_quintile", ["Age", "Deprivation"]), ("age_sex", ["Age", "Sex"])):
        for key, grp in grid.groupby(cols, sort=True):
            out.append((by, str(key[0]), str(key[1]), float(grp["predicted"].mean())))
    for _, r in grid[grid["Sex"] == "Female"].iterrows():
        out.append(("female_grid", r["Age"], str(r["Deprivation"]), float(r["predicted"])))
    schema = StructType([StructField("grouping", StringType()), StructField("Age", StringType()),
                         StructField("group_value", StringType()),
                         StructField("predicted_per_10000", DoubleType())])
    return spark.createDataFrame(out, schema)


# ---------------------------------------------------------------- model selection

LADDER_COVARIATES = ["Income_rate", "EMERG", "crime_rate", "drive_GP", "ALCOHOL", "DRUG", "pct_ref_self_referral"]


def ladder_rows(x: Extracts, needed: Sequence[str] = LADDER_COVARIATES,
                table: DataFrame | None = None) -> DataFrame:
    """Rate-model rows with the ``needed`` covariates present: all of the ladder's, so that its fits share their rows."""
    from edrates.plans.indicators import area_indicators
    extra = area_indicators(x.raw("zone_indicators"), x.raw("zone_lookup")).select(
        F.col("HB").alias("HBT"), F.col("Quintile").alias("Deprivation"), "ALCOHOL", "DRUG",
        "drive_GP")
    rows = rate_rows(x, table).join(extra, ["HBT", "Deprivation"], "left")
    for c in needed:
        rows = rows.where(F.col(c).isNotNull())
    return rows


TIMING = [Numeric("oohours_pct"), Numeric("weekend_pct")]
INDICATORS = [Numeric("Income_rate"), Numeric("EMERG"), Numeric("crime_rate"), Numeric("drive_GP")]
BASE = [AGE, SEX, DEP]
LADDER = [
    ("baseline", BASE, "negbin", "age, sex and quintile"),
    ("poisson", BASE, "poisson", "baseline as Poisson"),
    ("income", BASE + [Numeric("Income_rate")], "negbin", "baseline + income deprivation"),
    ("emergency", BASE + [Numeric("EMERG")], "negbin", "baseline + emergency admissions ratio"),
    ("timing", BASE + TIMING, "negbin", "baseline + out-of-hours and weekend shares"),
    ("self_referral", BASE + [Numeric("pct_ref_self_referral")], "negbin", "baseline + self-referral share"),
    ("indicators", [AGE, SEX] + INDICATORS + TIMING, "negbin", "indicators in place of quintile"),
    ("alcohol_drug", [AGE, SEX] + INDICATORS + TIMING + [Numeric("ALCOHOL"), Numeric("DRUG")],
     "negbin", "indicators + alcohol and drug ratios"),
    ("no_crime", [AGE, SEX, Numeric("Income_rate"), Numeric("EMERG"), Numeric("drive_GP")] + TIMING
     + [Numeric("ALCOHOL"), Numeric("DRUG")], "negbin", "previous without crime"),
    ("age_by_sex", BASE + TIMING + [Interaction("Age", "Sex")], "negbin", "timing + age by sex"),
    ("age_by_quintile", BASE + TIMING + [Interaction("Age", "Deprivation")], "negbin",
     "timing + age by quintile"),
    ("both_interactions", BASE + TIMING + [Interaction("Age", "Sex"), Interaction("Age", "Deprivation")],
     "negbin", "timing + both interactions"),
]


def attendance_aic_ladder(spark: SparkSession, x: Extracts, trend_k: int = 35) -> DataFrame:
    """AIC of twelve rate models on one persisted table, and the change against the baseline."""
    rows = ladder_rows(x).persist()
    try:
        out = []
        previous = None
        for name, terms, family, note in LADDER:
            fit = fit_additive(rows, "NumberOfAttendances", terms, [Smooth("t", k=trend_k), SEASON],
                               [Random("HBT")], family=family, offset="log_pop",
                               start=previous if family == "negbin" else None)
            if family == "negbin":
                previous = fit
            out.append((name, fit.aic, fit.edf_total, fit.theta, note))
    finally:
        rows.unpersist()
    base = out[0][1]
    data = [(n, a, a - base, e, t, note) for n, a, e, t, note in out]
    schema = StructType([StructField("model", StringType()), StructField("aic", DoubleType()),
                         StructField("delta_aic", DoubleType()), StructField("edf", DoubleType()),
                         StructField("theta", DoubleType()), StructField("note", StringType())])
    return spark.createDataFrame(data, schema)


#: Increment of each area indicator for a scaled rate ratio: one percentage
#: point of income deprivation, ten points of a ratio, ten crimes per 10,000,
#: one minute of driving.
INCREMENTS = {"Income_rate": 0.01, "EMERG": 10.0, "crime_rate": 10.0, "drive_GP": 1.0}


def attendance_scaled_effects(spark: SparkSession, x: Extracts, trend_k: int = 35) -> DataFrame:
    """Rate ratios of the area indicators per fixed increment and per interquartile range."""
    rows = ladder_rows(x, list(INCREMENTS)).persist()
    terms = [AGE, SEX, Interaction("Age", "Sex")] + INDICATORS + TIMING
    try:
        fit = fit_additive(rows, "NumberOfAttendances", terms, [Smooth("t", k=trend_k), SEASON],
                           [Random("HBT")], family="negbin", offset="log_pop")
        iqr = rows.agg(*[(F.percentile(c, F.lit(0.75)) - F.percentile(c, F.lit(0.25))).alias(c)
                         for c in INCREMENTS]).first()
    finally:
        rows.unpersist()
    coefs = {r["term"]: r for r in fit.parametric()}
    out = []
    for c, inc in INCREMENTS.items():
        b, se = coefs[c]["estimate"], coefs[c]["std_error"]
        for scale, step in (("increment", inc), ("iqr", float(iqr[c]))):
            if b is None:
                out.append((c, scale, step, None, None, None, None))
                continue
            rr = math.exp(b * step)
            lo, hi = math.exp((b - 1.96 * se) * step), math.exp((b + 1.96 * se) * step)
            out.append((c, scale, step, rr, min(lo, hi), max(lo, hi), round(100 * (rr - 1), 1)))
    schema = StructType([StructField("indicator", StringType()), StructField("scale", StringType())]
                        + [StructField(k, DoubleType()) for k in (
                            "step", "rate_ratio", "lower", "upper", "pct_change")])
    return spark.createDataFrame(out, schema)


def concurvity(spark: SparkSession, x: Extracts) -> DataFrame:
    """Concurvity of each smooth and random term of the final rate model."""
    fit = fit_rate(rate_rows(x))
    out = [(r["term"], r["worst"], r["observed"], r["estimate"]) for r in fit.concurvity()]
    schema = StructType([StructField("term", StringType())] + [
        StructField(c, DoubleType()) for c in ("worst", "observed", "estimate")])
    return spark.createDataFrame(out, schema)


def neighbour_index(residuals: np.ndarray, n_perm: int, seed: int) -> tuple[float | None, float | None]:
    """Variance from differences of neighbours over the variance of all, and its permutation p-value."""
    spread = residuals.var(ddof=1) if len(residuals) > 1 else 0.0
    if not spread > 0:
        return None, None

    def index(r: np.ndarray) -> float:
        return float(np.mean(np.diff(r) ** 2) / (2 * spread))

    rng, found = np.random.default_rng(seed), index(residuals)
    return found, (1 + sum(index(rng.permutation(residuals)) <= found for _ in range(n_perm))) / (1 + n_perm)


def basis_size_check(spark: SparkSession, x: Extracts, n_perm: int = 1000, seed: int = 1) -> DataFrame:
    """k-index of each smooth of the rate model, with a permutation p-value.

    Values well below 1 with a small p-value suggest that the basis is too small.
    Residuals are first summed per value of the covariate, in units of their
    standard deviation, so rows of equal value have no order to depend on; what
    reaches the driver is a number per month.
    """
    rows = rate_rows(x).persist()
    try:
        fit = fit_rate(rows)
        keyed = _row_diagnostics(rows, fit, "NumberOfAttendances", [s.name for s, *_ in fit.design.smooths], offset="log_pop")
        edf = {r["term"]: r["edf"] for r in fit.smooth_table()}
        out = []
        for spec, *_ in fit.design.smooths:
            sums = keyed.groupBy(spec.name).agg((F.sum("deviance_residual") / F.sqrt(F.count(F.lit(1)))).alias("r"))
            residuals = np.array([r["r"] for r in sums.orderBy(spec.name).collect()], float)
            term = f"s({spec.name})"
            out.append(("attendance_rate", term, spec.k - 1, edf[term], *neighbour_index(residuals, n_perm, seed)))
    finally:
        rows.unpersist()
    return spark.createDataFrame(out, "model string, term string, k_prime int, edf double, k_index double, p_value double")


# ---------------------------------------------------------------- jobs

def basis_size_check_job(spark: SparkSession, root: str) -> DataFrame:
    return basis_size_check(spark, Extracts.of(spark, root))


def attendance_aic_ladder_job(spark: SparkSession, root: str) -> DataFrame:
    return attendance_aic_ladder(spark, Extracts.of(spark, root))


def attendance_scaled_effects_job(spark: SparkSession, root: str) -> DataFrame:
    return attendance_scaled_effects(spark, Extracts.of(spark, root))


def concurvity_job(spark: SparkSession, root: str) -> DataFrame:
    return concurvity(spark, Extracts.of(spark, root))


def admission_additive_model_job(spark: SparkSession, root: str) -> DataFrame:
    return admission_additive_model(spark, Extracts.of(spark, root))


def admission_overdispersion_job(spark: SparkSession, root: str) -> DataFrame:
    return admission_overdispersion(spark, Extracts.of(spark, root))


def smooth_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return smooth_summary(spark, Extracts.of(spark, root))


def residual_diagnostics_job(spark: SparkSession, root: str) -> DataFrame:
    return residual_diagnostics(Extracts.of(spark, root))


def attendance_rate_model_job(spark: SparkSession, root: str) -> DataFrame:
    return attendance_rate_model(spark, rate_rows(Extracts.of(spark, root)))


def predict_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return predict_rates(spark, Extracts.of(spark, root))
