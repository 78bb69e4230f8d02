"""Distributed logistic regression against closed forms and a dense NumPy fit."""

from __future__ import annotations

import math

import numpy as np
import pytest

from edrates.models.design import Factor, Interaction, Numeric
from edrates.models.glm import cell_diagnostics, fit_binomial
from edrates.models.special import betainc, f_upper, t_two_sided


def _by_term(fit, quasi=False):
    return {r["term"]: r for r in fit.table(quasi)}


def test_single_factor_closed_form(spark):
    # one factor: estimates are log odds of each group against the baseline
    rows = [("a", 3, 10), ("a", 5, 12), ("a", 1, 9), ("b", 7, 10), ("b", 4, 11), ("c", 2, 20)]
    df = spark.createDataFrame(rows, "g string, s long, n long")
    fit = fit_binomial(df, "s", "n", [Factor("g", ("c", "a", "b"))])
    t = _by_term(fit)
    assert t["(Intercept)"]["estimate"] == pytest.approx(-2.197225, abs=1e-6)
    assert t["(Intercept)"]["std_error"] == pytest.approx(0.745356, abs=1e-6)
    assert t["ga"]["estimate"] == pytest.approx(math.log(9 / 22) - math.log(2 / 18), abs=1e-6)
    assert t["gb"]["estimate"] == pytest.approx(2.292535, abs=1e-6)


def _dense_irls(x, y, m, iters=50):
    beta = np.zeros(x.shape[1])
    for _ in range(iters):
        eta = x @ beta
        mu = 1 / (1 + np.exp(-eta))
        w = m * mu * (1 - mu)
        z = eta + (y / m - mu) / (mu * (1 - mu))
        beta = np.linalg.solve(x.T @ (x * w[:, None]), x.T @ (w * z))
    mu = 1 / (1 + np.exp(-(x @ beta)))
    w = m * mu * (1 - mu)
    cov = np.linalg.inv(x.T @ (x * w[:, None]))
    return beta, cov


def test_matches_dense_fit_with_interaction_and_numeric(spark):
    rng = np.random.default_rng(7)
    rows = []
    for a in ["p", "q", "r"]:
        for b in [1, 2]:
            for k in range(6):
                u = float(k) / 5
                eta = -1 + {"p": 0, "q": 0.5, "r": -0.4}[a] + (0.3 if b == 2 else 0) + 0.8 * u
                n = int(rng.integers(20, 60))
                s = int(rng.binomial(n, 1 / (1 + math.exp(-eta))))
                rows.append((a, b, u, s, n))
    df = spark.createDataFrame(rows, "a string, b int, u double, s long, n long").repartition(3)
    terms = [Factor("a"), Factor("b"), Numeric("u"), Interaction("a", "b")]
    fit = fit_binomial(df, "s", "n", terms)
    assert fit.design.columns == ["(Intercept)", "aq", "ar", "b2", "u", "aq:b2", "ar:b2"]
    a = np.array([r[0] for r in rows])
    b = np.array([r[1] for r in rows])
    u = np.array([r[2] for r in rows])
    x = np.column_stack([np.ones(len(rows)), a == "q", a == "r", b == 2, u,
                         (a == "q") & (b == 2), (a == "r") & (b == 2)]).astype(float)
    y = np.array([r[3] for r in rows], float)
    m = np.array([r[4] for r in rows], float)
    beta, cov = _dense_irls(x, y, m)
    np.testing.assert_allclose(fit.coef, beta, rtol=1e-6, atol=1e-8)
    np.testing.assert_allclose(np.sqrt(np.diag(fit.cov)), np.sqrt(np.diag(cov)), rtol=1e-5)
    quasi = _by_term(fit, True)
    plain = _by_term(fit, False)
    for k in plain:
        assert quasi[k]["std_error"] == pytest.approx(plain[k]["std_error"] * math.sqrt(fit.phi))
        assert quasi[k]["estimate"] == pytest.approx(plain[k]["estimate"])


def test_aliased_column_is_null(spark):
    # department type is fixed by board here, so its column repeats the board's
    rows = [("A", "T1", 10, 40), ("A", "T1", 12, 40), ("B", "T3", 5, 40), ("B", "T3", 7, 41),
            ("C", "T1", 9, 30), ("C", "T1", 8, 33)]
    df = spark.createDataFrame(rows, "board string, dept string, s long, n long")
    fit = fit_binomial(df, "s", "n", [Factor("board"), Factor("dept")])
    t = _by_term(fit)
    assert t["deptT3"]["estimate"] is None
    assert t["boardB"]["estimate"] is not None
    assert fit.rank == 3


def test_separation_gives_no_finite_estimates(spark):
    # group b never succeeds: its log odds have no finite maximum
    rows = [("a", 3, 10), ("a", 4, 10), ("b", 0, 10), ("b", 0, 12)]
    df = spark.createDataFrame(rows, "g string, s long, n long")
    fit = fit_binomial(df, "s", "n", [Factor("g")])
    assert fit.separated
    assert all(r["estimate"] is None for r in fit.table(False))


def test_leverage_sums_to_rank(spark):
    rows = [("a", 3, 10), ("a", 5, 12), ("a", 1, 9), ("b", 7, 10), ("b", 4, 11), ("c", 2, 20),
            ("c", 5, 21)]
    df = spark.createDataFrame(rows, "g string, s long, n long")
    fit = fit_binomial(df, "s", "n", [Factor("g")])
    d = cell_diagnostics(df, fit, "s", "n", ["g", "s", "n"]).toPandas()
    assert d["leverage"].sum() == pytest.approx(fit.rank, rel=1e-8)
    assert (d["pearson_residual"] ** 2).sum() == pytest.approx(fit.pearson, rel=1e-8)
    assert (d["deviance_residual"] ** 2).sum() == pytest.approx(fit.deviance, rel=1e-8)


def test_tail_probabilities():
    assert t_two_sided(2.228138852, 10) == pytest.approx(0.05, abs=1e-6)
    assert t_two_sided(1.959963985, 1e7) == pytest.approx(0.05, abs=1e-5)
    assert f_upper(4.102821015, 2, 10) == pytest.approx(0.05, abs=1e-6)
    assert f_upper(1.0, 5, 5) == pytest.approx(0.5, abs=1e-9)
    assert betainc(2.0, 3.0, 0.4) == pytest.approx(0.5248, abs=1e-9)
