"""Forecasts and release checks on small made-up tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from edrates.plans.monitoring import COUNT_EXTRACTS, attendance_forecast, check_release


def test_forecast_follows_the_seasons(spark):
    rows = [("A", y * 100 + m, 1000 + 300 * int(math.sin(m) > 0)) for y in range(2018, 2022) for m in range(1, 13)]
    rows += [("new", 202112, 5), ("A", 999999, 7), (None, 202101, None)]
    table = spark.createDataFrame(rows, "HBT string, Month int, NumberOfAttendances long")
    found = {(r.HBT, r.kind, r.Month): r for r in attendance_forecast(table).collect()}
    assert len(found) == 3 * 24 and all(0 <= r.lower <= r.forecast <= r.upper for r in found.values())
    for month in range(1, 13):
        test, ahead = found["A", "test", 202100 + month], found["A", "forecast", 202200 + month]
        assert math.isclose(test.forecast, test.actual) and math.isclose(ahead.forecast, test.actual)
        assert ahead.actual is None
    changed = table.withColumn("NumberOfAttendances", F.when(F.col("Month") > 202012, 1).otherwise(F.col("NumberOfAttendances")))
    again = {(r.HBT, r.kind, r.Month): r.forecast for r in attendance_forecast(changed).collect()}
    assert all(again[k] == r.forecast for k, r in found.items() if r.kind == "test")


def test_release_check_names_every_fault(spark):
    rows = [(202101, 5), (202101, 5), (202113, 5), (202101, -1), (None, None), (202102, 0)]
    found = check_release(spark.createDataFrame(rows, "Month int, NumberOfAttendances long"), *COUNT_EXTRACTS["ae_timing"])
    assert {(r.Month, r.NumberOfAttendances): (r.copies, r.reasons, r.status) for r in found.collect()} == {
        (202101, 5): (2, [], "accepted"), (202113, 5): (1, ["period"], "quarantined"),
        (202101, -1): (1, ["count"], "quarantined"), (None, None): (1, ["period", "count"], "quarantined"),
        (202102, 0): (1, [], "accepted")}
