"""Binomial and quasibinomial logistic regression by distributed IRLS.

One pass = one Spark job: ``mapInPandas`` turns each batch of model-frame rows
into design rows and emits the batch's upper triangle of ``X'WX``, ``X'Wz``,
deviance, Pearson chi-square and row count as (index, value) rows; a grouped
sum (partially aggregated per task) adds them up and only the sums reach the
driver.  The driver solves the p x p system and broadcasts the next
coefficients inside the next pass's closure.

Aliased (non-estimable) columns are found from the first pass's ``X'WX`` in
column order, as a pivoting QR would drop them, and are reported as nulls.
A fit whose coefficients run off towards infinity (separation) is reported
as having no finite maximum.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from edrates.models.design import Design, Term, resolve
from edrates.models.special import normal_two_sided, t_two_sided

MU_EPS = 1e-10
Z95 = 1.96


def _binomial_parts(y, m, eta):
    mu = np.clip(1.0 / (1.0 + np.exp(-eta)), MU_EPS, 1 - MU_EPS)
    var = mu * (1.0 - mu)
    with np.errstate(divide="ignore", invalid="ignore"):
        t1 = np.where(y > 0, y * np.log(y / (m * mu)), 0.0)
        t2 = np.where(m - y > 0, (m - y) * np.log((m - y) / (m * (1.0 - mu))), 0.0)
    dev = 2.0 * (t1 + t2)
    pearson = (y - m * mu) ** 2 / (m * var)
    return mu, var, dev, pearson


def _stats_pass(frame: DataFrame, design: Design, y_col: str, n_col: str,
                keep: np.ndarray, beta: np.ndarray | None) -> dict:
    p = int(keep.sum())
    iu = np.triu_indices(p)
    size = len(iu[0]) + p + 3

    def stats(batches):
        acc = np.zeros(size)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = design.matrix(pdf)[:, keep]
            y = pdf[y_col].to_numpy(dtype=float)
            m = pdf[n_col].to_numpy(dtype=float)
            if beta is None:
                mu0 = (y + 0.5) / (m + 1.0)
                eta = np.log(mu0 / (1.0 - mu0))
            else:
                eta = x @ beta
            mu, var, dev, pearson = _binomial_parts(y, m, eta)
            w = m * var
            z = eta + (y / m - mu) / var
            g = x.T @ (x * w[:, None])
            acc[:len(iu[0])] += g[iu]
            acc[len(iu[0]):len(iu[0]) + p] += x.T @ (w * z)
            acc[-3] += dev.sum()
            acc[-2] += pearson.sum()
            acc[-1] += len(pdf)
        yield pd.DataFrame({"idx": np.arange(size, dtype=np.int32), "val": acc})

    rows = (frame.mapInPandas(stats, "idx int, val double")
            .groupBy("idx").agg(F.sum("val").alias("val")).collect())
    flat = np.zeros(size)
    for r in rows:
        flat[r["idx"]] = r["val"]
    g = np.zeros((p, p))
    g[iu] = flat[:len(iu[0])]
    g = g + g.T - np.diag(np.diag(g))
    return {"xtwx": g, "xtwz": flat[len(iu[0]):len(iu[0]) + p], "deviance": flat[-3],
            "pearson": flat[-2], "n": int(round(flat[-1]))}


def estimable(g: np.ndarray, tol: float = 1e-10) -> np.ndarray:
    """Columns that are not linear combinations of earlier columns (Gram-matrix test)."""
    p = g.shape[0]
    keep = np.zeros(p, dtype=bool)
    for j in range(p):
        if g[j, j] <= 0:
            continue
        k = np.nonzero(keep)[0]
        if len(k) == 0:
            keep[j] = True
            continue
        gk = g[np.ix_(k, k)]
        gj = g[k, j]
        resid = g[j, j] - gj @ np.linalg.solve(gk, gj)
        keep[j] = resid > tol * g[j, j]
    return keep


@dataclass
class GlmFit:
    """A fitted binomial GLM: estimates, unscaled covariance and fit statistics."""
    design: Design
    keep: np.ndarray
    coef: np.ndarray
    cov: np.ndarray
    deviance: float
    pearson: float
    n: int
    converged: bool
    separated: bool
    iterations: int

    @property
    def rank(self) -> int:
        return int(self.keep.sum())

    @property
    def df_residual(self) -> int:
        return self.n - self.rank

    @property
    def phi(self) -> float:
        return self.pearson / self.df_residual if self.df_residual > 0 else float("nan")

    def table(self, quasi: bool) -> list[dict]:
        """One dict per design column: estimate, std_error, statistic, p_value, ratio and interval."""
        scale = math.sqrt(self.phi) if quasi and self.df_residual > 0 else 1.0
        out = []
        kept = np.nonzero(self.keep)[0]
        pos = {j: i for i, j in enumerate(kept)}
        for j, name in enumerate(self.design.columns):
            row = {"term": name, "estimate": None, "std_error": None, "statistic": None,
                   "p_value": None, "odds_ratio": None, "lower": None, "upper": None}
            if j in pos and not self.separated:
                i = pos[j]
                b = float(self.coef[i])
                row.update(estimate=b, odds_ratio=math.exp(b))
                if quasi and self.df_residual <= 0:  # no residual left to estimate the scale from
                    out.append(row)
                    continue
                se = float(math.sqrt(self.cov[i, i]) * scale)
                stat = b / se if se > 0 else float("nan")
                pv = t_two_sided(stat, self.df_residual) if quasi else normal_two_sided(stat)
                row.update(std_error=se, statistic=stat, p_value=pv, lower=math.exp(b - Z95 * se),
                           upper=math.exp(b + Z95 * se))
            out.append(row)
        return out


#: Bytes of design rows one task handles in a pass.  Model tables are aggregated
#: cells, often small; each task of a pass costs scheduling time whatever its size.
BYTES_PER_TASK = 64 << 20


def right_size(data: DataFrame, n: int, width: int) -> DataFrame:
    """The cached rows coalesced (no shuffle) to one task per ``BYTES_PER_TASK`` of ``width`` design columns."""
    want = max(1, -(-8 * n * width // BYTES_PER_TASK))
    return data.coalesce(want) if want < data.rdd.getNumPartitions() else data


def fit_binomial(frame: DataFrame, successes: str, trials: str, terms: Sequence[Term],
                 max_iter: int = 25, tol: float = 1e-8, design: Design | None = None) -> GlmFit:
    """Maximum-likelihood logistic regression of ``successes`` out of ``trials``.

    ``frame`` should hold complete cases with ``trials > 0``; it is persisted for
    the passes and released at the end.
    """
    cols = list(dict.fromkeys([successes, trials] + (design.inputs if design else
                                                      [c for t in terms for c in _names(t)])))
    cached = frame.select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
    data = cached
    try:
        design = design or resolve(data, terms)
        full = np.ones(len(design.columns), dtype=bool)
        first = _stats_pass(data, design, successes, trials, full, None)
        data = right_size(data, first["n"], len(design.columns))
        keep = estimable(first["xtwx"])
        beta = np.linalg.solve(first["xtwx"][np.ix_(keep, keep)], first["xtwz"][keep])
        dev_old = None
        converged = False
        it = 0
        stats = first
        for it in range(1, max_iter + 1):
            stats = _stats_pass(data, design, successes, trials, keep, beta)
            dev = stats["deviance"]
            step = np.linalg.solve(stats["xtwx"], stats["xtwz"])
            # without a finite maximum the deviance settles while a coefficient still grows
            settled = np.max(np.abs(step - beta) / (1 + np.abs(beta)), initial=0) < 1e-4
            if dev_old is not None and abs(dev - dev_old) / (abs(dev) + 0.1) < tol and settled:
                converged = True
                break
            dev_old = dev
            beta = step
        cov = np.linalg.inv(stats["xtwx"])
        se = np.sqrt(np.clip(np.diag(cov), 0, None))
        separated = bool(np.any((np.abs(beta) > 15) & (se > 100))) or not converged
        return GlmFit(design, keep, beta, cov, float(stats["deviance"]), float(stats["pearson"]),
                      int(stats["n"]), converged, separated, it)
    finally:
        cached.unpersist()


def _names(t: Term) -> list[str]:
    return [t.left, t.right] if hasattr(t, "left") else [t.name]


def coefficient_frame(spark, fit: GlmFit, quasi: bool, columns: Sequence[str]) -> DataFrame:
    """The coefficient table as a DataFrame with the requested columns."""
    schema = StructType([StructField("term", StringType())] +
                        [StructField(c, DoubleType()) for c in columns if c != "term"])
    rows = [tuple(r[c] for c in ["term"] + [c for c in columns if c != "term"])
            for r in fit.table(quasi)]
    return spark.createDataFrame(rows, schema)


def cell_diagnostics(frame: DataFrame, fit: GlmFit, successes: str, trials: str,
                     keys: Sequence[str]) -> DataFrame:
    """Per-row fitted proportion, residuals, leverage and Cook's distance (quasibinomial scale).

    Computed on the executors with the coefficient covariance broadcast in the
    task closure; the leverage is the row's quadratic form ``w x' (X'WX)^-1 x``.
    """
    design, keep, beta, cov = fit.design, fit.keep, fit.coef, fit.cov
    phi, p = fit.phi, fit.rank
    key_fields = [f for f in frame.schema.fields if f.name in keys]
    out_schema = StructType(key_fields + [StructField(c, DoubleType()) for c in (
        "mu", "pearson_residual", "deviance_residual", "leverage", "std_residual",
        "cooks_distance")])

    def diag(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = design.matrix(pdf)[:, keep]
            y = pdf[successes].to_numpy(dtype=float)
            m = pdf[trials].to_numpy(dtype=float)
            mu, var, dev, _ = _binomial_parts(y, m, x @ beta)
            w = m * var
            h = w * np.einsum("ij,jk,ik->i", x, cov, x)
            pr = (y - m * mu) / np.sqrt(m * var)
            dr = np.sign(y - m * mu) * np.sqrt(np.maximum(dev, 0))
            left = np.where(1 - h < 1e-9, np.nan, 1 - h)  # a cell fitted exactly has no such residual
            sr = pr / np.sqrt(phi * left)
            res = pdf[list(keys)].copy()
            res["mu"], res["pearson_residual"], res["deviance_residual"] = mu, pr, dr
            res["leverage"], res["std_residual"] = h, sr
            res["cooks_distance"] = sr ** 2 * h / (p * left)
            yield res[[f.name for f in out_schema.fields]]

    cols = list(dict.fromkeys(list(keys) + [successes, trials] + design.inputs))
    return frame.select(*cols).mapInPandas(diag, out_schema)
