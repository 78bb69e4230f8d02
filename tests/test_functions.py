"""Hand-checkable cases for the column helpers and operators, and brute-force
comparisons on small rows built here (including nulls and ties)."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from edrates.functions import (age_band, elapsed_index, guarded_weighted_mean, hour_block,
                               recode_unknown, sum_or_null, sunday_week, total, weighted_mean)
from edrates.operators.ids import dense_ids, row_numbers
from edrates.operators.joins import capped_year, many_to_one_join
from edrates.operators.loess import loess_values
from edrates.operators.stats import (box_statistics, correlation_pairs, exact_quantiles,
                                     histogram)


def test_recode_unknown(spark):
    df = spark.createDataFrame([(None,), ("",), (" : ",), ("\t:",), (" GP ",)], "r string")
    got = [r[0] for r in df.select(recode_unknown("r")).collect()]
    assert got == ["Not Known"] * 4 + [" GP "]


def test_age_band_and_hour_block(spark):
    ages = spark.createDataFrame([(17,), (18,), (24,), (25,), (74,), (75,), (None,)], "a int")
    assert [r[0] for r in ages.select(age_band("a")).collect()] == [
        "Under 18", "18-24", "18-24", "25-39", "65-74", "75 plus", None]
    hours = spark.createDataFrame([(0,), (3,), (4,), (23,), (24,)], "h int")
    assert [r[0] for r in hours.select(hour_block("h")).collect()] == [1, 1, 2, 6, None]


def test_many_to_one_join_guard(spark):
    left = spark.createDataFrame([(1,), (2,)], "k int")
    right = spark.createDataFrame([(1, "a"), (3, "b"), (3, "c")], "k int, v string")
    assert many_to_one_join(left, right, ["k"]).count() == 2
    dup = spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string")
    with pytest.raises(Exception):
        many_to_one_join(left, dup, ["k"]).collect()


def test_capped_year_join(spark):
    pop = spark.createDataFrame([(2022, 10), (2024, 20)], "Year int, population int")
    facts = spark.createDataFrame([(2021,), (2023,), (2026,)], "year int")
    latest = pop.select(F.max("Year")).scalar()
    got = (facts.withColumn("Year", capped_year(F.col("year"), latest))
           .join(pop, "Year", "left").orderBy("year").collect())
    assert [r["population"] for r in got] == [None, None, 20]


def test_sums_and_weighted_means(spark):
    nulls = spark.createDataFrame([(None,), (None,)], "x int")
    row = nulls.agg(total("x").alias("t"), sum_or_null("x").alias("s")).first()
    assert row["t"] == 0 and row["s"] is None
    a = spark.createDataFrame([(10.0, 1.0), (20.0, 3.0), (None, 5.0)], "x double, w double")
    r = a.agg(weighted_mean("x", "w").alias("m"), guarded_weighted_mean("x", "w").alias("g")).first()
    assert r["m"] == pytest.approx(17.5) and r["g"] == pytest.approx(17.5)
    b = spark.createDataFrame([(10.0, 1.0), (20.0, None)], "x double, w double")
    r = b.agg(weighted_mean("x", "w").alias("m"), guarded_weighted_mean("x", "w").alias("g")).first()
    assert r["m"] is None and r["g"] == pytest.approx(10.0)
    # the Column form agrees with the SQL-string form
    r = b.agg(weighted_mean(F.col("x"), F.col("w")).alias("m")).first()
    assert r["m"] is None


def test_quantiles_and_correlation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (8.0,)], "v double")
    q = {r["p"]: r["value"] for r in exact_quantiles(df, "v", [0.25]).collect()}
    assert q[0.25] == pytest.approx(1.75)
    pairs = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, None)], "a double, b double")
    got = {(r["x"], r["y"]): (r["r"], r["n_pairs"]) for r in correlation_pairs(pairs, ["a", "b"]).collect()}
    assert got[("a", "b")] == (1.0, 2) and got[("a", "a")] == (1.0, 3)


def test_periods(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 6),), (dt.date(2024, 1, 7),)], "d date")
    assert [r[0] for r in df.select(sunday_week("d")).collect()] == [0, 1]
    one = spark.createDataFrame([(dt.date(2020, 11, 1),)], "d date")
    t = one.select(elapsed_index("d", F.lit(dt.date(2018, 1, 1))).alias("t")).first()["t"]
    assert t == pytest.approx(34.5)
    assert one.select(F.bround(F.lit(t), 0)).first()[0] == 34


def test_row_numbers_match_a_sorted_order(spark):
    rng = np.random.default_rng(3)
    rows = [(int(rng.integers(0, 5)), f"s{int(rng.integers(0, 40)):02d}", i) for i in range(300)]
    df = spark.createDataFrame(rows, "a int, b string, i int").repartition(5)
    got = row_numbers(df, ["a", "b", "i"], "n", num_partitions=4).orderBy("n").collect()
    want = sorted(rows)
    assert [r["n"] for r in got] == list(range(1, 301))
    assert [(r["a"], r["b"], r["i"]) for r in got] == want
    ids = dense_ids(df, ["b"], "bid").select("b", "bid").distinct().orderBy("b").collect()
    assert [r["bid"] for r in ids] == list(range(1, len(ids) + 1))


def test_histogram_brute_force(spark):
    vals = [0.0, 0.5, 1.0, 1.0, 2.5, 4.0, 9.9, 10.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    h = histogram(df, "v", bins=5).orderBy("bin").collect()
    a, b = 0.0, 10.0
    w = (b - a) / 4
    want = [0] * 5
    for v in vals:
        if v is not None:
            want[min(max(int(np.ceil((v - a) / w + 0.5)), 1), 5) - 1] += 1
    assert [r["count"] for r in h] == want
    assert [r["centre"] for r in h] == [a + k * w for k in range(5)]


def test_box_statistics_brute_force(spark):
    rng = np.random.default_rng(11)
    vals = list(rng.normal(size=40)) + [8.0, -7.0]
    df = spark.createDataFrame([("g", float(v)) for v in vals] + [("g", None)], "g string, v double")
    r = box_statistics(df, "v", ["g"]).first()
    x = np.array(vals)
    q1, med, q3 = np.percentile(x, [25, 50, 75])
    inside = x[(x >= q1 - 1.5 * (q3 - q1)) & (x <= q3 + 1.5 * (q3 - q1))]
    assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3))
    assert r["lower_whisker"] == pytest.approx(inside.min())
    assert r["upper_whisker"] == pytest.approx(inside.max())
    assert r["n_outliers"] == len(x) - len(inside) and r["n"] == len(x)


def test_loess_reproduces_quadratics_and_handles_short_series():
    x = np.arange(20, dtype=float) * 30
    y = 3 + 0.01 * x - 2e-5 * x ** 2
    np.testing.assert_allclose(loess_values(x, y), y, rtol=1e-9)
    assert np.isnan(loess_values(x[:3], y[:3])).all()


def test_unknown_column_fails_early(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(AnalysisException):
        df.select("missing_column")


def test_neighbour_variance_ratio_brute_force(spark):
    from edrates.operators.stats import neighbour_variance_ratio
    rng = np.random.default_rng(4)
    x = np.sort(rng.uniform(0, 10, 400))
    v = np.sin(x) + rng.normal(0, 0.1, 400)
    df = spark.createDataFrame([(float(a), float(b), i) for i, (a, b) in enumerate(zip(x, v))],
                               "x double, v double, i int").repartition(7)
    got = neighbour_variance_ratio(df, ["x", "i"], "v", num_partitions=5)
    want = (np.sum(np.diff(v) ** 2) / (2 * (len(v) - 1))) / np.var(v, ddof=1)
    assert got == pytest.approx(want, rel=1e-9)


def test_run_together_keeps_input_order(spark):
    from edrates.operators.concurrent import run_together
    tasks = [lambda n=n: spark.range(n).where("id % 3 = 0").count() for n in (10, 1, 300, 0, 47, 9)]
    assert run_together(tasks) == [len(range(0, n, 3)) for n in (10, 1, 300, 0, 47, 9)]
    assert run_together([]) == []
