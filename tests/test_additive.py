"""Penalised additive fits: planted effects, the unpenalised limit, families."""

from __future__ import annotations

import math

import numpy as np
import pytest

from edrates.models.additive import (Random, Smooth, binomial_row_modes, bspline, cyclic_bspline, fit_additive)
from edrates.models.design import Factor
from edrates.models.glm import fit_binomial


def test_bases_partition_unity():
    x = np.linspace(0, 10, 37)
    np.testing.assert_allclose(bspline(x, 0, 10, 8).sum(axis=1), 1.0, atol=1e-12)
    c = cyclic_bspline(np.array([1.0, 12.0, 6.5]), 1.0, 12.0, 12)
    np.testing.assert_allclose(c.sum(axis=1), 1.0, atol=1e-12)
    np.testing.assert_allclose(c[0], c[1], atol=1e-12)


def _planted(spark, seed=1):
    rng = np.random.default_rng(seed)
    sites = [f"s{i}" for i in range(8)]
    eff = {s: rng.normal(0, 0.3) for s in sites}
    rows = []
    for t in range(60):
        for s in sites:
            for g in ("a", "b"):
                m_num = t % 12 + 1
                eta = (-1 + (0.5 if g == "b" else 0) + 0.4 * math.sin(2 * math.pi * (m_num - 1) / 12)
                       + 0.6 * math.sin(t / 10) + eff[s])
                n = int(rng.integers(50, 150))
                rows.append((float(t), float(m_num), s, g, int(rng.binomial(n, 1 / (1 + math.exp(-eta)))), n))
    return spark.createDataFrame(rows, "t double, m_num double, site string, g string, y long, n long")


def test_binomial_recovers_planted_effect(spark):
    df = _planted(spark)
    fit = fit_additive(df, "y", [Factor("g")], [Smooth("t", k=20),
                                                Smooth("m_num", k=12, cyclic=True, lower=0.5, upper=12.5)],
                       [Random("site")], family="binomial", trials="n")
    gb = {r["term"]: r for r in fit.parametric()}["gb"]
    assert abs(gb["estimate"] - 0.5) < 3 * gb["std_error"] + 0.02
    assert fit.converged
    assert 0.7 < fit.deviance / fit.df_residual < 1.3
    smooth = {r["term"]: r for r in fit.smooth_table()}
    assert smooth["s(t)"]["edf"] > 3


def test_unpenalised_limit_is_the_glm(spark):
    df = _planted(spark, seed=2)
    add = fit_additive(df, "y", [Factor("g"), Factor("site")], family="binomial", trials="n")
    glm = fit_binomial(df, "y", "n", [Factor("g"), Factor("site")])
    a = {r["term"]: r["estimate"] for r in add.parametric()}
    g = {r["term"]: r["estimate"] for r in glm.table(False)}
    for k in g:
        assert a[k] == pytest.approx(g[k], abs=1e-6)


def test_negative_binomial_theta_and_offset(spark):
    rng = np.random.default_rng(5)
    theta = 4.0
    rows = []
    for i in range(3000):
        g = "b" if i % 2 else "a"
        pop = float(rng.integers(1000, 5000))
        mu = pop * 0.01 * (1.5 if g == "b" else 1.0)
        lam = rng.gamma(theta, mu / theta)
        rows.append((g, math.log(pop), int(rng.poisson(lam))))
    df = spark.createDataFrame(rows, "g string, log_pop double, y long")
    fit = fit_additive(df, "y", [Factor("g")], family="negbin", offset="log_pop")
    est = {r["term"]: r for r in fit.parametric()}
    assert est["(Intercept)"]["estimate"] == pytest.approx(math.log(0.01), abs=0.05)
    assert est["gb"]["estimate"] == pytest.approx(math.log(1.5), abs=0.06)
    assert fit.theta == pytest.approx(theta, rel=0.25)


def test_beta_binomial_recovers_overdispersion(spark):
    rng = np.random.default_rng(3)
    rho = 0.03
    rows = []
    for i in range(2000):
        g = "b" if i % 2 else "a"
        p = 1 / (1 + math.exp(-(-1 + 0.5 * (g == "b"))))
        n = int(rng.integers(50, 200))
        q = rng.beta(p * (1 - rho) / rho, (1 - p) * (1 - rho) / rho)
        rows.append((g, int(rng.binomial(n, q)), n))
    df = spark.createDataFrame(rows, "g string, y long, n long")
    fit = fit_additive(df, "y", [Factor("g")], family="betabinomial", trials="n")
    assert fit.theta == pytest.approx(rho, rel=0.2)
    gb = {r["term"]: r for r in fit.parametric()}["gb"]
    assert abs(gb["estimate"] - 0.5) < 3 * gb["std_error"]


def test_random_walk_and_information_criteria(spark):
    from edrates.models.additive import RandomWalk
    from edrates.models.bayes import information_criteria
    rng = np.random.default_rng(9)
    rows = []
    for month in range(1, 61):
        level = 0.5 * math.sin(month / 8)
        for g in ("a", "b"):
            n = int(rng.integers(80, 120))
            eta = -0.5 + (0.4 if g == "b" else 0) + level
            rows.append((month, g, int(rng.binomial(n, 1 / (1 + math.exp(-eta)))), n))
    df = spark.createDataFrame(rows, "month int, g string, y long, n long")
    flat = fit_additive(df, "y", [Factor("g")], family="binomial", trials="n")
    walk = fit_additive(df, "y", [Factor("g")], [RandomWalk("month", order=2)],
                        family="binomial", trials="n")
    ic_flat = information_criteria(df, flat, "y", "n")
    ic_walk = information_criteria(df, walk, "y", "n")
    assert ic_walk["waic"] < ic_flat["waic"]
    assert ic_walk["dic"] < ic_flat["dic"]
    assert 0 < ic_walk["p_waic"] < len(rows)


def _overdispersed(spark, sd=0.4, seed=3, n_t=40):
    rng = np.random.default_rng(seed)
    sites = [f"s{i}" for i in range(6)]
    eff = {s: rng.normal(0, 0.3) for s in sites}
    rows = []
    for t in range(n_t):
        for s in sites:
            for g in ("a", "b"):
                eta = -1 + (0.5 if g == "b" else 0) + eff[s] + rng.normal(0, sd)
                n = int(rng.integers(50, 300))
                rows.append((s, g, int(rng.binomial(n, 1 / (1 + math.exp(-eta)))), n))
    # odd rows: all admitted, none admitted, a single trial
    rows += [("s0", "a", 40, 40), ("s1", "b", 0, 60), ("s2", "a", 1, 1)]
    return spark.createDataFrame(rows, "site string, g string, y long, n long")


def test_row_effect_recovers_planted_spread(spark):
    df = _overdispersed(spark)
    fit = fit_additive(df, "y", [Factor("g")], [], [Random("site")], family="binomial",
                       trials="n", row_effect=True)
    assert fit.converged
    assert abs(1 / math.sqrt(fit.row_precision) - 0.4) < 0.08
    gb = {r["term"]: r for r in fit.parametric()}["gb"]
    assert abs(gb["estimate"] - 0.5) < 3 * gb["std_error"]
    plain = fit_additive(df, "y", [Factor("g")], [], [Random("site")], family="binomial", trials="n")
    # the row effect widens the errors that binomial variance understates
    assert gb["std_error"] > 1.5 * {r["term"]: r for r in plain.parametric()}["gb"]["std_error"]


def test_row_effect_fit_is_the_joint_mode(spark):
    """Brute force: Newton over the coefficients and every row effect together, at the
    fitted precisions, lands on the coefficients the eliminating passes found."""
    df = _overdispersed(spark, n_t=6)
    fit = fit_additive(df, "y", [Factor("g")], [], [Random("site")], family="binomial",
                       trials="n", row_effect=True, tol=1e-12, max_passes=200)
    pdf = df.toPandas()
    x = fit.design.matrix(pdf)
    y, m = pdf["y"].to_numpy(float), pdf["n"].to_numpy(float)
    n, p = x.shape
    s = np.zeros((p, p))
    for b, lam in zip(fit.design.blocks, fit.lambdas):
        s[b.start:b.stop, b.start:b.stop] += lam * b.penalty
    s += 1e-8 * np.eye(p)
    tau = fit.row_precision
    theta = np.zeros(p + n)
    a = np.hstack([x, np.eye(n)])
    pen = np.zeros((p + n, p + n))
    pen[:p, :p] = s
    pen[p:, p:] = tau * np.eye(n)
    for _ in range(100):
        mu = 1 / (1 + np.exp(-(a @ theta)))
        grad = a.T @ (y - m * mu) - pen @ theta
        hess = a.T @ (a * (m * mu * (1 - mu))[:, None]) + pen
        theta = theta + np.linalg.solve(hess, grad)
    np.testing.assert_allclose(fit.coef, theta[:p], atol=2e-3)


def test_row_modes_match_grid_search():
    from edrates.models.additive import binomial_row_modes
    eta0 = np.array([-2.0, 0.0, 1.5, 3.0, -4.0])
    y = np.array([0.0, 7.0, 30.0, 1.0, 5.0])
    m = np.array([10.0, 7.0, 40.0, 1.0, 5.0])
    tau = 2.5
    u, _ = binomial_row_modes(eta0, y, m, tau)
    grid = np.linspace(-8, 8, 160001)
    for i in range(len(y)):
        eta = eta0[i] + grid
        obj = y[i] * eta - m[i] * np.log1p(np.exp(eta)) - 0.5 * tau * grid ** 2
        assert abs(u[i] - grid[np.argmax(obj)]) < 1e-3


def test_row_effect_only_for_binomial(spark):
    df = _overdispersed(spark, n_t=2)
    with pytest.raises(ValueError):
        fit_additive(df, "y", [Factor("g")], family="poisson", row_effect=True)


@pytest.mark.parametrize("tau", [1e-3, 1.0, 1e4])
def test_row_modes_are_found_from_any_start(tau):
    start, share = (a.ravel() for a in np.meshgrid(np.linspace(-8, 8, 161), [0.0, 0.1, 0.5, 0.9, 1.0]))
    trials = np.full(len(start), 500.0)
    modes, weight = binomial_row_modes(start, share * trials, trials, tau)
    slope = share * trials - trials / (1 + np.exp(-(start + modes))) - tau * modes
    np.testing.assert_allclose(slope / (weight + tau), 0, atol=1e-6)
