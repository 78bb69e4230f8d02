"""Joins with guarantees the plain DataFrame join does not give."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def many_to_one_join(left: DataFrame, right: DataFrame, on: Sequence[str],
                     label: str = "lookup") -> DataFrame:
    """Left join that fails when a left row would match more than one right row.

    The right side is reduced to one row per key with its match count; that
    aggregation is hash-partitioned on the keys, so the join reuses it without
    a second shuffle of the right side.  The check is a filter above the join
    that raises an error for a left row whose key has several right rows, so
    column pruning cannot drop it.  Right keys that no left row uses may repeat.
    """
    keys = list(on)
    values = [c for c in right.columns if c not in keys]
    reduced = right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n_match"),
                                       *[F.first(c).alias(c) for c in values])
    joined = left.join(reduced, keys, "left")
    guard = F.when(F.col("_n_match") > 1, F.raise_error(F.concat(
        F.lit(f"many-to-one join on {label} violated: key matched "),
        F.col("_n_match").cast("string"), F.lit(" rows")))).otherwise(F.lit(True))
    return joined.where(guard.cast("boolean")).drop("_n_match")


def capped_year(year: F.Column, latest: F.Column) -> F.Column:
    """``min(year, latest)``, null when the year is null (later years reuse the latest)."""
    return F.when(year.isNotNull() & latest.isNotNull(), F.least(year, latest))


def null_safe_left_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on ``keys`` where null keys match each other."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])
