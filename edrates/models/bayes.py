"""Posterior summaries and information criteria for fits read as Laplace approximations.

A penalised fit whose smoothing parameters are the precisions of Gaussian
random effects (iid, random walks) is the posterior mode of the corresponding
hierarchical model; the inverse penalised Hessian is its Gaussian posterior
covariance at the estimated precisions (an empirical-Bayes Laplace
approximation: intervals are narrower than those integrating over the
precisions).  Fixed effects get flat priors.

WAIC and DIC need each row's posterior predictive: the row's linear predictor
is ``N(x b, x V x')``, integrated with Gauss-Hermite quadrature inside the
tasks, and only three sums per model reach the driver.  With a per-row effect
the row's mode is solved again in the task and its conditional variance
``1 / (w + tau)`` is added, so WAIC integrates over the row effect too.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edrates.models.additive import AdditiveFit, _family_parts, binomial_row_modes
from edrates.models.grouped import with_effects

Z95 = 1.96


def posterior_fixed(fit: AdditiveFit) -> list[dict]:
    """Mean, sd and 2.5/97.5% quantiles of each fixed effect, and the same on the odds scale."""
    out = []
    for r in fit.parametric():
        m, s = r["estimate"], r["std_error"]
        out.append({"term": r["term"], "mean": m, "sd": s, "q025": m - Z95 * s, "q975": m + Z95 * s,
                    "ratio": math.exp(m), "ratio_q025": math.exp(m - Z95 * s),
                    "ratio_q975": math.exp(m + Z95 * s)})
    return out


def information_criteria(frame: DataFrame, fit: AdditiveFit, response: str,
                         trials: str | None = None, offset: str | None = None,
                         nodes: int = 15) -> dict:
    """WAIC (with p_waic) and DIC (with p_D = effective df) of a fit over ``frame``."""
    design, beta, vcov, family, theta = fit.design, fit.coef, fit.vcov, fit.family, fit.theta
    tau, grouped = fit.row_precision, getattr(fit, "group", None) is not None
    t, w = np.polynomial.hermite.hermgauss(nodes)
    w = w / math.sqrt(math.pi)

    def sums(batches):
        acc = np.zeros(3)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = design.matrix(pdf)
            y = pdf[response].to_numpy(dtype=float)
            m = pdf[trials].to_numpy(dtype=float) if trials else np.ones(len(pdf))
            off = pdf[offset].to_numpy(dtype=float) if offset else np.zeros(len(pdf))
            mean = x @ beta + off + pdf["group_effect"].to_numpy(dtype=float)
            if grouped:  # the level's effect moves against the other coefficients and has a spread of its own
                known = pdf["group_spread"].notna().to_numpy()
                x[known] -= np.array(pdf.loc[known, "group_shift"].tolist()).reshape(-1, x.shape[1])
            var = np.maximum(((x @ vcov) * x).sum(axis=1), 0)
            if grouped:
                var = var + pdf["group_spread"].fillna(0.0).to_numpy()
            if tau is not None:
                u, w_mode = binomial_row_modes(mean, y, m, tau)
                mean = mean + u
                # the mode of the row's effect takes up part of any change in the other effects
                var = var * (tau / (w_mode + tau)) ** 2 + 1 / (w_mode + tau)
            sd = np.sqrt(var)
            ll = np.stack([_family_parts(family, y, m, mean + math.sqrt(2) * sd * tk, theta)[5]
                           for tk in t], axis=1)
            top = ll.max(axis=1, keepdims=True)
            lppd = (top[:, 0] + np.log(np.exp(ll - top) @ w))
            e1 = ll @ w
            p_waic = (ll ** 2) @ w - e1 ** 2
            ll_mean = _family_parts(family, y, m, mean, theta)[5]
            acc += [lppd.sum(), p_waic.sum(), ll_mean.sum()]
        yield pd.DataFrame({"idx": np.arange(3, dtype=np.int32), "val": acc})

    cols = list(dict.fromkeys([response] + ([trials] if trials else []) + ([offset] if offset else [])
                              + design.inputs + ([fit.group.name] if grouped else [])))
    rows = (with_effects(frame.select(*cols), fit, spreads=grouped).mapInPandas(sums, "idx int, val double").groupBy("idx")
            .agg(F.sum("val").alias("val")).collect())
    v = {r["idx"]: r["val"] for r in rows}
    lppd, p_waic, ll_mean = v.get(0, 0.0), v.get(1, 0.0), v.get(2, 0.0)
    return {"waic": -2 * (lppd - p_waic), "p_waic": p_waic, "lppd": lppd,
            "dic": -2 * ll_mean + 2 * fit.edf_total, "p_d": fit.edf_total}
