"""Local quadratic regression (loess) fitted to many short series at once.

Each series (one site's months, one scope's months) is a group of at most a
few hundred points: the number of periods, which does not grow with the data.
Spark shuffles the series to tasks with ``applyInPandas`` and each task fits its
series with NumPy; no pair of points is ever materialised as a row.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType


def loess_values(x: np.ndarray, y: np.ndarray, span: float = 0.75) -> np.ndarray:
    """Loess fit evaluated at each ``x``: local quadratic, tricube weights, no robustness.

    The neighbourhood of a point is its ``q = floor(span * n)`` nearest points
    (ties in distance go to the earlier point); weights are
    ``(1 - (d / d_q)^3)^3`` with ``d_q`` the q-th smallest distance.  The fit is
    NaN when ``q < 3`` or the local system is singular.
    """
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    n = len(x)
    q = int(np.floor(span * n))
    out = np.full(n, np.nan)
    if q < 3:
        return out
    order_x = np.argsort(x, kind="stable")
    xs, ys = x[order_x], y[order_x]
    fitted = np.full(n, np.nan)
    for i in range(n):
        d = np.abs(xs - xs[i])
        near = np.argsort(d, kind="stable")[:q]
        dq = d[near[-1]]
        if dq <= 0:
            continue
        u = (xs[near] - xs[i]) / dq
        w = (1.0 - np.abs(u) ** 3) ** 3
        design = np.stack([np.ones(q), u, u * u], axis=1)
        m = design.T @ (design * w[:, None])
        if np.linalg.matrix_rank(m) < 3:
            continue
        beta = np.linalg.solve(m, design.T @ (w * ys[near]))
        fitted[i] = beta[0]
    out[order_x] = fitted
    return out


def loess_trend(df: DataFrame, series: Sequence[str], x: str, y: str,
                out: str = "trend", span: float = 0.75) -> DataFrame:
    """Add column ``out``: the loess fit of ``y`` on ``x`` within each series.

    Rows pass through unchanged; rows with a null ``y`` get a null trend and do
    not enter the fit.  With no series columns the whole frame is one series,
    which must then be small (for example one row per month).
    """
    keys = list(series) or ["_series"]
    src = df if series else df.withColumn("_series", F.lit(0))
    schema = StructType(src.schema.fields + [StructField(out, DoubleType())])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        ok = pdf[y].notna().to_numpy()
        trend = np.full(len(pdf), np.nan)
        if ok.any():
            trend[ok] = loess_values(pdf.loc[ok, x].to_numpy(dtype=float),
                                     pdf.loc[ok, y].to_numpy(dtype=float), span)
        res = pdf.copy()
        res[out] = pd.Series(trend, index=pdf.index).astype(object).where(~np.isnan(trend), None)
        return res

    fitted = src.groupBy(*keys).applyInPandas(fit, schema)
    return fitted if series else fitted.drop("_series")


def loess_sql(series_cte: str, group: str | None, span: float = 0.75) -> str:
    """SQL computing the same fit from a CTE ``series_cte`` with columns (g, x, y).

    Used as an independent statement of the fit in tests: it pairs every point
    with every other point of its series, which is fine for a check but is
    exactly what the Spark version avoids.
    """
    g_eq = "a.g IS NOT DISTINCT FROM b.g" if group else "TRUE"
    return f"""
lo_pairs AS (SELECT a.g, a.x AS x0, b.x, b.y, abs(b.x - a.x) AS d,
                    row_number() OVER (PARTITION BY a.g, a.x ORDER BY abs(b.x - a.x), b.x) AS rk,
                    count(*) OVER (PARTITION BY a.g, a.x) AS n
             FROM {series_cte} a JOIN {series_cte} b ON {g_eq}
             WHERE a.y IS NOT NULL AND b.y IS NOT NULL),
lo_q AS (SELECT *, CAST(floor({span} * n) AS BIGINT) AS q FROM lo_pairs),
lo_dq AS (SELECT g, x0, max(d) FILTER (WHERE rk = q) AS dq, max(q) AS q FROM lo_q GROUP BY g, x0),
lo_w AS (SELECT p.g, p.x0, p.y, (p.x - p.x0) / k.dq AS u,
                power(1 - power(abs(p.x - p.x0) / k.dq, 3), 3) AS w
         FROM lo_q p JOIN lo_dq k ON p.g IS NOT DISTINCT FROM k.g AND p.x0 = k.x0
         WHERE p.rk <= k.q AND k.q >= 3 AND k.dq > 0),
lo_m AS (SELECT g, x0, sum(w) s0, sum(w*u) s1, sum(w*u*u) s2, sum(w*u*u*u) s3, sum(w*u*u*u*u) s4,
                sum(w*y) t0, sum(w*u*y) t1, sum(w*u*u*y) t2 FROM lo_w GROUP BY g, x0),
lo_fit AS (SELECT g, x0,
    (t0*(s2*s4 - s3*s3) - s1*(t1*s4 - s3*t2) + s2*(t1*s3 - s2*t2)) /
    NULLIF(s0*(s2*s4 - s3*s3) - s1*(s1*s4 - s3*s2) + s2*(s1*s3 - s2*s2), 0) AS trend
    FROM lo_m)"""
