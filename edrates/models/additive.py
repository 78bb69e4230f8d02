"""Penalised additive models fitted with distributed passes.

Terms: the parametric terms of ``edrates.models.design`` plus

* ``Smooth``: a cubic B-spline basis with a second-order difference penalty
  (cyclic basis and penalty for seasonal terms), centred by a sum-to-zero
  constraint over the data rows;
* ``Random``: one indicator column per level with a ridge penalty (a random
  intercept);
* a per-row effect (``row_effect=True``, binomial): one iid normal effect per
  row with an estimated precision.  Its block of the Hessian is diagonal, so
  each row's effect is solved by scalar Newton steps inside the task that
  reads the row and eliminated there (the row's weight becomes
  ``w * tau / (w + tau)``); no row effect ever reaches the driver.

Every pass is one Spark job reducing the rows to ``X'WX``, ``X'Wz``, deviance,
Pearson chi-square and log-likelihood sums (for the negative binomial also the
log-likelihood on a small grid of theta values).  The driver then updates the
smoothing parameters with the generalised Fellner-Schall rule, iterated to its
fixed point for the pass's working model (it needs only the p x p sums), theta
with a Newton step on its profile likelihood, and the coefficients with a
penalised Newton step; the three move together, so a fit costs about ten
passes and never one pass per candidate smoothing parameter.

Smooth covariates must take a bounded number of distinct values (periods such
as months or month numbers): the constraint is computed from their value
counts, which are collected to the driver.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edrates.models.design import Design, Interaction, resolve
from edrates.models.glm import estimable, right_size
from edrates.models.rows import DesignRows, chunks, numbers
from edrates.models.special import log_gamma, normal_two_sided, t_two_sided

log = logging.getLogger(__name__)

Z95 = 1.96


@dataclass(frozen=True)
class Smooth:
    """Smooth function of a numeric covariate with ``k`` basis functions.

    ``cyclic`` joins the ends of ``[lower, upper]`` (the value ``upper`` equals
    ``lower``); bounds default to the data range.
    """
    name: str
    k: int = 10
    cyclic: bool = False
    lower: float | None = None
    upper: float | None = None


@dataclass(frozen=True)
class RandomWalk:
    """Random walk of order 1 or 2 over the ordered distinct values of an index column.

    One coefficient per value, penalised by squared differences of the given
    order (joined end to start when ``cyclic``), with a sum-to-zero constraint.
    The penalty's smoothing parameter is the walk's precision.
    """
    name: str
    order: int = 1
    cyclic: bool = False


@dataclass(frozen=True)
class Random:
    """Random intercept for each level of a categorical column."""
    name: str


def bspline(x: np.ndarray, lo: float, hi: float, k: int) -> np.ndarray:
    """Cubic B-spline basis with ``k`` functions and equally spaced knots over [lo, hi]."""
    m = k - 3
    h = (hi - lo) / m
    t = lo + h * np.arange(-3, m + 4)
    x = np.clip(np.asarray(x, dtype=float), lo, hi - 1e-9 * (hi - lo))
    b = ((x[:, None] >= t[None, :-1]) & (x[:, None] < t[None, 1:])).astype(float)
    for d in range(1, 4):
        left = (x[:, None] - t[None, :-d - 1]) / (t[d:-1] - t[:-d - 1])[None, :]
        right = (t[None, d + 1:] - x[:, None]) / (t[d + 1:] - t[1:-d])[None, :]
        b = left * b[:, :-1] + right * b[:, 1:]
    return b[:, :k]


def cyclic_bspline(x: np.ndarray, lo: float, hi: float, k: int) -> np.ndarray:
    """Periodic cubic B-spline basis with ``k`` functions on the circle [lo, hi)."""
    period = hi - lo
    h = period / k
    t = lo + h * np.arange(-3, k + 4)
    xx = lo + np.mod(np.asarray(x, dtype=float) - lo, period)
    b = ((xx[:, None] >= t[None, :-1]) & (xx[:, None] < t[None, 1:])).astype(float)
    for d in range(1, 4):
        left = (xx[:, None] - t[None, :-d - 1]) / (t[d:-1] - t[:-d - 1])[None, :]
        right = (t[None, d + 1:] - xx[:, None]) / (t[d + 1:] - t[1:-d])[None, :]
        b = left * b[:, :-1] + right * b[:, 1:]
    out = b[:, 3:k + 3].copy()
    out[:, k - 3:] += b[:, :3]
    return out


def difference_penalty(k: int, cyclic: bool, order: int = 2) -> np.ndarray:
    """Difference penalty ``D'D`` of the given order (circulant when cyclic)."""
    if cyclic:
        step = np.array([1.0, -1.0]) if order == 1 else np.array([1.0, -2.0, 1.0])
        d = np.zeros((k, k))
        for i in range(k):
            for j, v in enumerate(step):
                d[i, (i + j) % k] += v
    else:
        d = np.diff(np.eye(k), order, axis=0)
    return d.T @ d


@dataclass
class Block:
    label: str
    start: int
    stop: int
    penalty: np.ndarray
    rank: int


@dataclass
class AdditiveDesign:
    """Parametric design plus smooth and random blocks with their penalties."""
    param: Design
    smooths: list = field(default_factory=list)   # (Smooth, lo, hi, Z)
    walks: list = field(default_factory=list)     # (RandomWalk, levels, Z)
    randoms: list = field(default_factory=list)   # (Random, levels)
    blocks: list[Block] = field(default_factory=list)
    columns: list[str] = field(default_factory=list)

    @property
    def inputs(self) -> list[str]:
        names = list(self.param.inputs)
        names += [s.name for s, *_ in self.smooths] + [w.name for w, *_ in self.walks]
        names += [r.name for r, _ in self.randoms]
        return list(dict.fromkeys(names))

    def basis(self, spec: Smooth, lo: float, hi: float, x: np.ndarray) -> np.ndarray:
        return (cyclic_bspline if spec.cyclic else bspline)(x, lo, hi, spec.k)

    def matrix(self, pdf: pd.DataFrame) -> np.ndarray:
        parts = [self.param.matrix(pdf)]
        for spec, lo, hi, z in self.smooths:
            parts.append(self.basis(spec, lo, hi, pdf[spec.name].to_numpy(dtype=float)) @ z)
        for spec, levels, z in self.walks:
            parts.append(_one_hot(pdf[spec.name], levels) @ z)
        for spec, levels in self.randoms:
            codes = pd.Categorical(pdf[spec.name], categories=levels).codes
            m = np.zeros((len(pdf), len(levels)))
            ok = codes >= 0
            m[np.nonzero(ok)[0], codes[ok]] = 1.0
            parts.append(m)
        return np.hstack(parts)


def _one_hot(values: pd.Series, levels: list) -> np.ndarray:
    codes = pd.Categorical(values, categories=levels).codes
    m = np.zeros((len(values), len(levels)))
    ok = codes >= 0
    m[np.nonzero(ok)[0], codes[ok]] = 1.0
    return m


def resolve_additive(df: DataFrame, terms: Sequence, smooths: Sequence,
                     randoms: Sequence[Random]) -> AdditiveDesign:
    """Levels, ranges and centring constraints (one small aggregation per smooth)."""
    param = resolve(df, terms)
    design = AdditiveDesign(param=param, columns=list(param.columns))
    pos = len(param.columns)
    walks = [s for s in smooths if isinstance(s, RandomWalk)]
    smooths = [s for s in smooths if not isinstance(s, RandomWalk)]
    for spec in smooths:
        counts = df.groupBy(F.col(spec.name).cast("double").alias("v")).count().collect()
        vals = np.array([r["v"] for r in counts if r["v"] is not None], dtype=float)
        wts = np.array([r["count"] for r in counts if r["v"] is not None], dtype=float)
        lo = spec.lower if spec.lower is not None else float(vals.min())
        hi = spec.upper if spec.upper is not None else float(vals.max())
        b = (cyclic_bspline if spec.cyclic else bspline)(vals, lo, hi, spec.k)
        c = (wts[:, None] * b).sum(axis=0) / wts.sum()
        q, _ = np.linalg.qr(c.reshape(-1, 1), mode="complete")
        z = q[:, 1:]
        s = z.T @ difference_penalty(spec.k, spec.cyclic) @ z
        rank = spec.k - 1 if spec.cyclic else spec.k - 2
        design.smooths.append((spec, lo, hi, z))
        design.blocks.append(Block(f"s({spec.name})", pos, pos + z.shape[1], s, rank))
        design.columns += [f"s({spec.name}).{i + 1}" for i in range(z.shape[1])]
        pos += z.shape[1]
    for spec in walks:
        levels = sorted(v for v in df.agg(F.collect_set(spec.name)).first()[0] if v is not None)
        k = len(levels)
        q, _ = np.linalg.qr(np.ones((k, 1)), mode="complete")
        z = q[:, 1:]
        s_pen = z.T @ difference_penalty(k, spec.cyclic, spec.order) @ z
        rank = k - 1 if (spec.cyclic or spec.order == 1) else k - 2
        design.walks.append((spec, levels, z))
        design.blocks.append(Block(f"f({spec.name})", pos, pos + k - 1, s_pen, rank))
        design.columns += [f"f({spec.name}).{i + 1}" for i in range(k - 1)]
        pos += k - 1
    for spec in randoms:
        levels = sorted(v for v in df.agg(F.collect_set(spec.name)).first()[0] if v is not None)
        design.randoms.append((spec, levels))
        design.blocks.append(Block(f"s({spec.name})", pos, pos + len(levels),
                                   np.eye(len(levels)), len(levels)))
        design.columns += [f"s({spec.name}).{lv}" for lv in levels]
        pos += len(levels)
    return design


# ---------------------------------------------------------------- families

def _family_parts(family: str, y, m, eta, theta):
    """Mean, IRLS weight, working response, unit deviance, Pearson and log-likelihood."""
    if family == "binomial":
        mu = np.clip(1 / (1 + np.exp(-eta)), 1e-10, 1 - 1e-10)
        var = mu * (1 - mu)
        w = m * var
        z = eta + (y / m - mu) / var
        with np.errstate(divide="ignore", invalid="ignore"):
            dev = 2 * (np.where(y > 0, y * np.log(y / (m * mu)), 0)
                       + np.where(m - y > 0, (m - y) * np.log((m - y) / (m * (1 - mu))), 0))
        pear = (y - m * mu) ** 2 / (m * var)
        ll = (log_gamma(m + 1) - log_gamma(y + 1) - log_gamma(m - y + 1)
              + y * np.log(mu) + (m - y) * np.log(1 - mu))
        return mu * m, w, z, dev, pear, ll
    if family == "betabinomial":
        mu = np.clip(1 / (1 + np.exp(-eta)), 1e-10, 1 - 1e-10)
        rho = theta
        var = mu * (1 - mu)
        infl = 1 + (m - 1) * rho
        w = m * var / infl
        z = eta + (y / m - mu) / var
        with np.errstate(divide="ignore", invalid="ignore"):
            dev = 2 * (np.where(y > 0, y * np.log(y / (m * mu)), 0)
                       + np.where(m - y > 0, (m - y) * np.log((m - y) / (m * (1 - mu))), 0)) / infl
        pear = (y - m * mu) ** 2 / (m * var * infl)
        return mu * m, w, z, dev, pear, _bb_loglik(y, m, mu, rho)
    mu = np.exp(np.clip(eta, -30, 30))
    if family == "poisson":
        w = mu
        with np.errstate(divide="ignore", invalid="ignore"):
            dev = 2 * (np.where(y > 0, y * np.log(y / mu), 0) - (y - mu))
        pear = (y - mu) ** 2 / mu
        ll = y * np.log(mu) - mu - log_gamma(y + 1)
    else:
        w = mu / (1 + mu / theta)
        with np.errstate(divide="ignore", invalid="ignore"):
            dev = 2 * (np.where(y > 0, y * np.log(y / mu), 0)
                       - (y + theta) * np.log((y + theta) / (mu + theta)))
        pear = (y - mu) ** 2 / (mu + mu ** 2 / theta)
        ll = _nb_loglik(y, mu, theta)
    z = eta + (y - mu) / mu
    return mu, w, z, dev, pear, ll


def _nb_loglik(y, mu, theta):
    return (log_gamma(y + theta) - log_gamma(theta) - log_gamma(y + 1)
            + theta * np.log(theta / (mu + theta)) + y * np.log(mu / (mu + theta)))


def _bb_loglik(y, m, mu, rho):
    a = mu * (1 - rho) / rho
    b = (1 - mu) * (1 - rho) / rho
    return (log_gamma(m + 1) - log_gamma(y + 1) - log_gamma(m - y + 1)
            + log_gamma(y + a) + log_gamma(m - y + b) - log_gamma(m + a + b)
            - log_gamma(a) - log_gamma(b) + log_gamma(a + b))


def binomial_row_modes(eta0, y, m, tau, iters: int = 100, tol: float = 1e-10):
    """Mode of each row's effect ``u ~ N(0, 1/tau)`` under ``Binomial(m, logit^-1(eta0 + u))``.

    The log-posterior of ``u`` is concave, so its slope has one root.  Newton steps may jump
    to and fro across it; one that leaves the range known to hold the root halves that range
    instead.  Rows are solved together as arrays.  Returns the modes and the binomial
    weight ``m mu (1 - mu)`` at them.
    """

    def mean(u):
        return np.clip(1 / (1 + np.exp(-np.clip(eta0 + u, -700, 700))), 1e-10, 1 - 1e-10)

    u = np.zeros_like(eta0)
    reach = (y - m * mean(u)) / tau
    low, high = np.minimum(reach, 0.0), np.maximum(reach, 0.0)
    for _ in range(iters):
        mu = mean(u)
        slope = y - m * mu - tau * u
        low, high = np.where(slope > 0, u, low), np.where(slope < 0, u, high)
        new = u + np.clip(slope / (m * mu * (1 - mu) + tau), -5.0, 5.0)
        new = np.where((new < low) | (new > high) | (new == low) & (slope < 0) | (new == high) & (slope > 0), (low + high) / 2, new)
        moved = np.max(np.abs(new - u), initial=0.0)
        u = new
        if moved < tol:
            break
    mu = mean(u)
    return u, m * mu * (1 - mu)


THETA_STEPS = np.array([-0.2, -0.1, 0.0, 0.1, 0.2])


def _pass(frame: DataFrame, design: AdditiveDesign, family: str, y_col: str,
          trials: str | None, offset: str | None, beta, theta, row_tau: float | None = None) -> dict:
    p = len(design.columns)
    iu = np.triu_indices(p)
    nt = len(iu[0])
    rows_at = nt + p + 5 + len(THETA_STEPS)
    size = rows_at + 3

    def stats(batches):
        acc = np.zeros(size)
        for table in chunks(batches):
            x = DesignRows(design, table)
            y = numbers(table, y_col)
            m = numbers(table, trials) if trials else np.ones(len(y))
            off = numbers(table, offset) if offset else np.zeros(len(y))
            if beta is None:
                if family in ("binomial", "betabinomial"):
                    r = (y + 0.5) / (m + 1)
                    eta = np.log(r / (1 - r))
                else:
                    eta = np.log(y + 0.1)
            else:
                linear = x.times(beta)
                eta = linear + off
            if row_tau is not None and beta is not None:
                # eliminate each row's effect: weight w*tau/(w+tau), gradient at the row mode
                u, w_mode = binomial_row_modes(eta, y, m, row_tau)
                mu, _, _, dev, pear, ll = _family_parts(family, y, m, eta + u, theta)
                w = w_mode * row_tau / (w_mode + row_tau)
                z = linear + (y - mu) / w
                acc[rows_at] += float((u * u).sum())
                acc[rows_at + 1] += float((w_mode / (w_mode + row_tau)).sum())
                acc[rows_at + 2] += float((ll - 0.5 * row_tau * u * u + 0.5 * math.log(row_tau)
                                           - 0.5 * np.log(w_mode + row_tau)).sum())
            else:
                mu, w, z, dev, pear, ll = _family_parts(family, y, m, eta, theta)
                z = z - off
            acc[:nt] += x.gram(w)[iu]
            acc[nt:nt + p] += x.summed(w * z)
            acc[nt + p] += dev.sum()
            acc[nt + p + 1] += pear.sum()
            acc[nt + p + 2] += ll.sum()
            acc[nt + p + 3] += len(y)
            acc[nt + p + 4] += y.sum()
            if family == "negbin":
                for i, step in enumerate(THETA_STEPS):
                    acc[nt + p + 5 + i] += _nb_loglik(y, mu, theta * math.exp(step)).sum()
            elif family == "betabinomial":
                p_hat = mu / m
                for i, step in enumerate(THETA_STEPS):
                    r = theta * math.exp(step)
                    acc[nt + p + 5 + i] += _bb_loglik(y, m, p_hat, min(r, 0.999)).sum()
        yield pa.RecordBatch.from_pydict({"idx": np.arange(size, dtype=np.int32), "val": acc})

    rows = (frame.mapInArrow(stats, "idx int, val double").groupBy("idx")
            .agg(F.sum("val").alias("val")).collect())
    flat = np.zeros(size)
    for r in rows:
        flat[r["idx"]] = r["val"]
    g = np.zeros((p, p))
    g[iu] = flat[:nt]
    g = g + g.T - np.diag(np.diag(g))
    return {"xtwx": g, "xtwz": flat[nt:nt + p], "deviance": flat[nt + p],
            "pearson": flat[nt + p + 1], "loglik": flat[nt + p + 2], "n": int(round(flat[nt + p + 3])),
            "theta_ll": flat[nt + p + 5:rows_at], "row_sq": flat[rows_at],
            "row_edf": flat[rows_at + 1], "row_marginal": flat[rows_at + 2]}


@dataclass
class AdditiveFit:
    """A fitted penalised model and its summaries."""
    design: AdditiveDesign
    family: str
    quasi: bool
    coef: np.ndarray
    vcov: np.ndarray            # Bayesian covariance (X'WX + S)^-1, times phi when quasi
    edf: np.ndarray             # per coefficient
    lambdas: np.ndarray
    theta: float | None
    deviance: float
    pearson: float
    loglik: float
    n: int
    passes: int
    converged: bool
    gram: np.ndarray | None = None
    row_precision: float | None = None   # precision of the per-row effect, when fitted
    row_edf: float = 0.0                 # effective df of the per-row effects
    aliased: np.ndarray | None = None    # parametric columns that earlier ones determine

    @property
    def edf_total(self) -> float:
        return float(self.edf.sum()) + self.row_edf

    @property
    def df_residual(self) -> float:
        return self.n - self.edf_total

    @property
    def phi(self) -> float:
        return self.pearson / self.df_residual if self.quasi else 1.0

    @property
    def aic(self) -> float:
        extra = 1 if self.family in ("negbin", "betabinomial") else 0
        return -2 * self.loglik + 2 * (self.edf_total + extra)

    def parametric(self) -> list[dict]:
        """Parametric coefficients with errors, tests and exp-scale intervals; nulls for aliased ones."""
        out = []
        for j, name in enumerate(self.design.param.columns):
            if self.aliased is not None and self.aliased[j]:
                out.append({"term": name, **dict.fromkeys(("estimate", "std_error", "statistic", "p_value", "ratio",
                                                           "lower", "upper"))})
                continue
            b = float(self.coef[j])
            se = float(math.sqrt(max(self.vcov[j, j], 0)))
            stat = b / se if se > 0 else float("nan")
            pv = t_two_sided(stat, self.df_residual) if self.quasi else normal_two_sided(stat)
            out.append({"term": name, "estimate": b, "std_error": se, "statistic": stat,
                        "p_value": pv, "ratio": math.exp(b), "lower": math.exp(b - Z95 * se),
                        "upper": math.exp(b + Z95 * se)})
        return out

    def concurvity(self) -> list[dict]:
        """How far the other columns explain each smooth or random block (weighted Gram matrix).

        ``worst``: largest share of any function in the block's span explained by
        the rest; ``observed``: the share for the fitted function; ``estimate``:
        the average share over the block's directions.
        """
        g = self.gram
        p = g.shape[0]
        out = []
        for blk in self.design.blocks:
            j = np.arange(blk.start, blk.stop)
            o = np.setdiff1d(np.arange(p), j)
            gjj, gjo, goo = g[np.ix_(j, j)], g[np.ix_(j, o)], g[np.ix_(o, o)]
            proj = gjo @ np.linalg.pinv(goo) @ gjo.T
            m = np.linalg.pinv(gjj) @ proj
            b = self.coef[j]
            den = float(b @ gjj @ b)
            out.append({"term": blk.label,
                        "worst": float(np.max(np.real(np.linalg.eigvals(m)))),
                        "observed": float(b @ proj @ b) / den if den > 0 else float("nan"),
                        "estimate": float(np.trace(m)) / len(j)})
        return out

    def smooth_table(self) -> list[dict]:
        return [{"term": blk.label, "edf": float(self.edf[blk.start:blk.stop].sum()),
                 "lambda": float(lam), "n_coef": blk.stop - blk.start}
                for blk, lam in zip(self.design.blocks, self.lambdas)]


#: Smoothing-parameter updates per pass, each on the driver's p x p sums.
INNER_UPDATES = 50


def _fellner_schall(blocks, lam, beta, v, phi):
    """One generalised Fellner-Schall update of every block's smoothing parameter."""
    new = lam.copy()
    for j, b in enumerate(blocks):
        bj = beta[b.start:b.stop]
        quad = float(bj @ b.penalty @ bj)
        trvs = float(np.sum(v[b.start:b.stop, b.start:b.stop] * b.penalty))
        num = phi * (b.rank - lam[j] * trvs)
        new[j] = np.clip(num / max(quad, 1e-12), 1e-8, 1e10) if num > 0 else min(lam[j] * 10, 1e10)
    return new


def fit_additive(frame: DataFrame, response: str, terms: Sequence, smooths: Sequence[Smooth] = (),
                 randoms: Sequence[Random] = (), family: str = "binomial",
                 trials: str | None = None, offset: str | None = None, quasi: bool = False,
                 theta: float | None = None, max_passes: int = 60, tol: float = 1e-7,
                 fixed_lambdas: Sequence[float] | None = None,
                 start: "AdditiveFit | None" = None,
                 extra_columns: Sequence[str] | None = None,
                 row_effect: bool = False) -> AdditiveFit:
    """Fit a penalised GLM (binomial with ``trials``, poisson, or negbin with an offset).

    ``quasi`` estimates the scale from Pearson chi-square over the residual
    effective df; it changes the smoothing parameters and the errors.  With
    ``family='negbin'`` theta is estimated unless given.  ``start``, a fit
    with the same smooth and random terms, warm-starts the smoothing
    parameters and theta (a ladder of related models then needs few passes).
    ``row_effect`` (binomial only) adds one iid effect per row; its precision
    is updated with the other smoothing parameters, using each row's
    conditional variance ``1 / (w + tau)``.
    """
    if row_effect and family != "binomial":
        raise ValueError("a per-row effect is fitted for the binomial family only")
    cols = [response] + ([trials] if trials else []) + ([offset] if offset else [])
    names = []
    for t in terms:
        names += [t.left, t.right] if isinstance(t, Interaction) else [t.name]
    names += [s.name for s in smooths] + [r.name for r in randoms]
    names += [c for c in (extra_columns or [])]
    cached = frame.select(*dict.fromkeys(cols + names)).persist(StorageLevel.MEMORY_AND_DISK)
    data = cached
    try:
        design = resolve_additive(data, terms, smooths, randoms)
        p = len(design.columns)
        est_theta = family in ("negbin", "betabinomial") and theta is None
        th = theta if theta is not None else (
            10.0 if family == "negbin" else 0.01 if family == "betabinomial" else None)
        if start is not None and est_theta and start.theta is not None:
            th = start.theta
        stats = _pass(data, design, family, response, trials, offset, None, th)
        data = right_size(data, stats["n"], p)
        g = stats["xtwx"]
        blocks = design.blocks
        warm = (start is not None and fixed_lambdas is None
                and [b.label for b in start.design.blocks] == [b.label for b in blocks])
        lam = np.array(fixed_lambdas if fixed_lambdas is not None else list(start.lambdas) if warm else [
            max(np.trace(g[b.start:b.stop, b.start:b.stop]), 1e-8) / max(np.trace(b.penalty), 1e-8)
            * 1e-2 for b in blocks], dtype=float)

        def penalty(lv):
            s = np.zeros((p, p))
            for b, lv_j in zip(blocks, lv):
                s[b.start:b.stop, b.start:b.stop] += lv_j * b.penalty
            return s

        # a column that earlier ones determine is held at zero
        n_param = len(design.param.columns)
        aliased = ~estimable(g[:n_param, :n_param])
        ridge = np.diag(np.where(np.append(aliased, np.zeros(p - n_param, bool)), 1e12, 1e-8))
        beta = np.linalg.solve(g + penalty(lam) + ridge, stats["xtwz"])
        tau = None
        if row_effect:
            tau = start.row_precision if start is not None and start.row_precision else 10.0
        prev = None
        prev_edf = None
        converged = False
        passes = 1
        for passes in range(2, max_passes + 1):
            stats = _pass(data, design, family, response, trials, offset, beta, th, tau)
            g = stats["xtwx"]
            h = g + penalty(lam) + ridge
            v = np.linalg.inv(h)
            edf = np.sum(v * g, axis=1)
            phi = stats["pearson"] / max(stats["n"] - edf.sum(), 1.0) if quasi else 1.0
            crit = stats["deviance"] + beta @ penalty(lam) @ beta
            tau_change = 0.0
            if tau is not None:
                crit += tau * stats["row_sq"]
                new_tau = float(np.clip(stats["row_edf"] / max(stats["row_sq"], 1e-12), 1e-4, 1e8))
                tau_change = abs(math.log(new_tau / tau))
                tau = new_tau
            if fixed_lambdas is None:
                # the update needs only this pass's sums, so it is iterated to its fixed
                # point for the pass's working model here instead of once per pass
                for _ in range(INNER_UPDATES):
                    v_in = np.linalg.inv(g + penalty(lam) + ridge)
                    b_in = v_in @ stats["xtwz"]
                    phi_in = (stats["pearson"] / max(stats["n"] - np.sum(v_in * g), 1.0)
                              if quasi else 1.0)
                    new = _fellner_schall(blocks, lam, b_in, v_in, phi_in)
                    settled = np.max(np.abs(np.log(new / lam)), initial=0.0) < 1e-4
                    lam = new
                    if settled:
                        break
            block_edf = np.array([edf[b.start:b.stop].sum() for b in blocks])
            edf_change = (np.max(np.abs(block_edf - prev_edf))
                          if prev_edf is not None and len(blocks) else 0.0)
            prev_edf = block_edf
            if est_theta:
                ll = stats["theta_ll"]
                a, b1, _ = np.polyfit(THETA_STEPS, ll, 2)
                step = -b1 / (2 * a) if a < 0 else (0.2 if b1 > 0 else -0.2)
                hi_clip = 0.999 if family == "betabinomial" else 1e7
                th = float(np.clip(th * math.exp(np.clip(step, -1.0, 1.0)), 1e-6, hi_clip))
            beta = np.linalg.solve(g + penalty(lam) + ridge, stats["xtwz"])
            if (prev is not None and abs(crit - prev) / (abs(crit) + 0.1) < tol
                    and edf_change < 1e-3 and tau_change < 1e-3):
                converged = True
                break
            prev = crit
        if not converged:
            log.warning("the fit of %s did not settle within %d passes", response, max_passes)
        stats = _pass(data, design, family, response, trials, offset, beta, th, tau)
        g = stats["xtwx"]
        v = np.linalg.inv(g + penalty(lam) + ridge)
        edf = np.sum(v * g, axis=1)
        n = stats["n"]
        phi = stats["pearson"] / max(n - edf.sum(), 1.0) if quasi else 1.0
        return AdditiveFit(design, family, quasi, beta, v * phi, edf, lam, th,
                           float(stats["deviance"]), float(stats["pearson"]),
                           float(stats["loglik"]), n, passes + 1, converged, g,
                           tau, float(stats["row_edf"]) if tau is not None else 0.0, aliased)
    finally:
        cached.unpersist()


