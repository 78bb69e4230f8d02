"""Model reports on made-up tables with planted effects."""

from __future__ import annotations

import math

import numpy as np
import pytest

from edrates.models.additive import fit_additive
from edrates.models.design import Factor, Numeric
from edrates.models.glm import fit_binomial
from edrates.plans import additive_models
from edrates.plans.additive_models import neighbour_index
from edrates.plans.glm_models import frequent_indicator_model
from edrates.plans.model_reports import BASELINE_BOARD, attendance_indicator_model, board_map_table, board_rate_ratios

BOARD_RATIOS = {"A": 0.5, BASELINE_BOARD: 1.0, "Z": 1.6}


@pytest.fixture(scope="module")
def rate_table(spark):
    rng = np.random.default_rng(4)
    rows = []
    for t in range(24):
        for board, ratio in BOARD_RATIOS.items():
            for age in ("Under 18", "18-24"):
                for sex in ("Female", "Male"):
                    for quintile in (1, 2):
                        income, others = float(rng.normal()), [float(v) for v in rng.normal(size=5)]
                        mean = 5000 * 0.02 * ratio * math.exp(0.2 * income + 0.3 * (age == "18-24"))
                        count = int(rng.poisson(rng.gamma(50, mean / 50)))
                        rows.append((count, math.log(5000), float(t), float(t % 12 + 1), board, age, sex, quintile, income, *others))
    return spark.createDataFrame(rows, "NumberOfAttendances long, log_pop double, t double, m_num double, HBT string, Age string, "
                                       "Sex string, Deprivation int, Income_rate double, EMERG double, crime_rate double, "
                                       "drive_GP double, oohours_pct double, weekend_pct double").persist()


def test_board_ratios(spark, rate_table):
    names = spark.createDataFrame([("A", "Alpha"), ("Q", "No rows")], "HBT string, HBName string")
    ratios = board_rate_ratios(spark, rate_table, names)
    found = {r.HBT: r for r in ratios.collect()}
    assert [board for board, _ in sorted(found.items(), key=lambda f: f[1].rank)] == ["Z", BASELINE_BOARD, "A"]
    base = found[BASELINE_BOARD]
    assert (base.rate_ratio, base.lower, base.upper, base.HBName, found["A"].HBName) == (1, 1, 1, None, "Alpha")
    assert all(abs(found[b].rate_ratio / r - 1) < 0.1 for b, r in BOARD_RATIOS.items())
    layer = spark.createDataFrame([("A", b"1"), ("Q", b"2")], "HBCode string, geometry binary")
    assert {(r.HBCode, r.rate_ratio) for r in board_map_table(layer, ratios).collect()} == {("A", found["A"].rate_ratio), ("Q", None)}


def test_indicator_ratios_scale_with_their_unit(spark, rate_table):
    found = {r.term: r for r in attendance_indicator_model(spark, rate_table, rate_table.count()).collect()}
    assert abs(found["Income_rate"].estimate - 0.2) < 3 * found["Income_rate"].std_error
    assert "(Intercept)" not in found
    scaled = rate_table.withColumn("Income_rate", rate_table["Income_rate"] * 100)
    again = {r.term: r for r in attendance_indicator_model(spark, scaled, scaled.count()).collect()}
    assert again["Income_rate"].estimate * 100 == pytest.approx(found["Income_rate"].estimate, rel=1e-3)
    assert again["EMERG"].estimate == pytest.approx(found["EMERG"].estimate, rel=1e-2, abs=1e-5)


def test_determined_terms_are_null(spark):
    rng = np.random.default_rng(8)
    rows = [(int(rng.poisson(20 * (1 + i % 2))), "ab"[i % 2], 3.0 * (i % 2)) for i in range(200)]
    fit = fit_additive(spark.createDataFrame(rows, "y long, g string, x double"), "y", [Factor("g"), Numeric("x")], family="poisson")
    found = {r["term"]: r["estimate"] for r in fit.parametric()}
    assert found["x"] is None and abs(found["gb"] - math.log(2)) < 0.1


def test_frequent_model_on_indicators(spark):
    rng = np.random.default_rng(6)
    rows = []
    for i in range(600):
        income = float(rng.normal())
        odds = math.exp(-2 + 0.5 * income)
        rows.append((["Under 18", "18-24"][i % 2], ["Male", "Female"][i // 2 % 2], "AB"[i // 4 % 2], "Type 1", income,
                     *[float(v) for v in rng.normal(size=3)], int(rng.binomial(200, odds / (1 + odds))), 200))
    rows.append(("18-24", "Male", "A", "Type 1", None, 1.0, 1.0, 1.0, 150, 200))
    table = spark.createDataFrame(rows, "Age string, Sex string, HBT string, DepartmentType string, Income_rate double, EMERG double, "
                                        "crime_rate double, drive_GP double, frequent long, total_patients long")
    found = [r for r in frequent_indicator_model(spark, table).collect()]
    assert [r.term for r in found] == ["(Intercept)", "Age18-24", "SexMale", "Income_rate", "EMERG", "crime_rate", "drive_GP", "HBTB"]
    assert abs(found[3].estimate - 0.5) < 3 * found[3].std_error


def test_no_errors_without_residuals(spark):
    table = spark.createDataFrame([("a", 3, 10), ("b", 5, 10)], "g string, y long, n long")
    row = fit_binomial(table, "y", "n", [Factor("g")]).table(True)[1]
    assert row["estimate"] == pytest.approx(math.log(7 / 3)) and row["std_error"] is None and row["lower"] is None


def test_neighbour_index_sees_a_missed_curve():
    rng = np.random.default_rng(1)
    noise = rng.normal(size=100)
    index, p = neighbour_index(noise, 200, 1)
    assert 0.7 < index < 1.3 and p > 0.01
    index, p = neighbour_index(noise * 0.3 + np.sin(np.arange(100) / 8), 200, 1)
    assert index < 0.5 and p < 0.01
    assert neighbour_index(np.ones(3), 10, 1) == (None, None)


def counted(df):
    """The rows of ``df``, and an accumulator of how many were worked out."""
    built = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            built.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), built


def test_predictions_build_their_rows_once(spark, rate_table, monkeypatch):
    rows, built = counted(rate_table)
    monkeypatch.setattr(additive_models, "rate_rows", lambda x: rows)
    assert additive_models.predict_rates(spark, None).count() > 0
    assert built.value == rate_table.count()


def test_scaled_effects_build_their_rows_once(spark, rate_table, monkeypatch):
    rows, built = counted(rate_table)
    monkeypatch.setattr(additive_models, "ladder_rows", lambda x, needed: rows)
    assert additive_models.attendance_scaled_effects(spark, None).count() == 8
    assert built.value == rate_table.count()


def test_residuals_build_their_rows_once(spark, rate_table, monkeypatch):
    cells = [(202001 + t, site, "Type 1" if site < "c" else "Type 3", age, 20 + (7 * t + ord(site)) % 11, 100, float(t), float(t + 1))
             for t in range(12) for site in "abcd" for age in ("18-24", "75 plus")]
    admissions, built_cells = counted(spark.createDataFrame(
        cells, "Month int, TreatmentLocation string, DepartmentType string, Age string, admitted long, total_attendances long, "
               "t double, m_num double"))
    rates, built_rates = counted(rate_table.selectExpr("*", "CAST(t AS INT) AS Month"))
    monkeypatch.setattr(additive_models, "admission_rows", lambda x: admissions)
    monkeypatch.setattr(additive_models, "rate_rows", lambda x: rates)
    assert additive_models.residual_diagnostics(None).count() == len(cells) + rate_table.count()
    assert (built_cells.value, built_rates.value) == (len(cells), rate_table.count())
