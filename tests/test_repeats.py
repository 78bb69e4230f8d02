"""Repeated deliveries of an extract's rows."""

from __future__ import annotations

from edrates.plans.clean import without_repeats


def test_rows_are_dealt_out_before_they_are_compared(spark):
    rows = [(202401, "a", 1), (202401, "a", 1), (202401, None, 1), (202401, None, 1), (202401, "a", 2)]
    found = without_repeats(spark.createDataFrame(rows, "month int, site string, n long"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.index("Exchange hashpartitioning")
    assert sorted(map(tuple, found.collect()), key=str) == sorted({*rows}, key=str)
