"""Random intercepts eliminated on executors: equal to the dense fit, and right with very many levels."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from edrates.models.additive import Random, Smooth, resolve_additive
from edrates.models.design import Factor, Numeric
from edrates.models.rows import DesignRows, coded


def admissions(spark, sites: int, months: int, spread: float = 0.4, row_spread: float = 0.0, seed: int = 1):
    rng = np.random.default_rng(seed)
    effects = rng.normal(0, spread, sites)
    rows = []
    for site, effect in enumerate(effects):
        for t in range(months):
            for g in ("a", "b"):
                n = int(rng.integers(20, 200))
                eta = -1 + 0.5 * (g == "b") + 0.4 * math.sin(t / 4) + effect + rng.normal(0, row_spread)
                rows.append((f"s{site}", float(t), g, int(rng.binomial(n, 1 / (1 + math.exp(-eta)))), n))
    rows.append((None, 0.0, "a", 3, 10))  # a cell of no known site
    return spark.createDataFrame(rows, "site string, t double, g string, y long, n long").repartition(4), effects


def test_a_chunk_of_design_rows_equals_the_laid_out_design(spark):
    rng = np.random.default_rng(3)
    frame = pd.DataFrame({"g": rng.choice(["a", "b", "c"], 400), "t": rng.integers(0, 20, 400).astype(float),
                          "x": rng.normal(size=400), "site": rng.choice(["p", "q", "r"], 400)})
    design = resolve_additive(spark.createDataFrame(frame), [Factor("g"), Numeric("x")], [Smooth("t", k=6)], ())
    table, w = pa.Table.from_pandas(frame), rng.uniform(size=400)
    whole, found = design.matrix(frame), DesignRows(design, table)
    beta = rng.normal(size=whole.shape[1])
    np.testing.assert_allclose(found.times(beta), whole @ beta, atol=1e-12)
    np.testing.assert_allclose(found.summed(w), whole.T @ w, atol=1e-10)
    np.testing.assert_allclose(found.gram(w), (whole * w[:, None]).T @ whole, atol=1e-10)
    for name in ("site", "x"):  # few levels, and one a row
        level, names = coded(table, name)
        wanted = np.zeros((len(names), len(beta)))
        np.add.at(wanted, level, whole * w[:, None])
        np.testing.assert_allclose(found.summed_by(level, len(names), w), wanted, atol=1e-10)
