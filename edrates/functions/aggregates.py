"""Aggregate expressions with explicit missing-value rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _q(name: str) -> str:
    return f"`{name}`"


def total(c: Column | str) -> Column:
    """Sum that skips nulls and gives 0 when nothing is summed."""
    if isinstance(c, str):
        return F.expr(f"coalesce(sum({_q(c)}), 0)")
    return F.coalesce(F.sum(c), F.lit(0))


def sum_or_null(c: Column | str) -> Column:
    """Sum that skips nulls and is null when every input is null."""
    return F.sum(_col(c))


def weighted_mean(x: Column | str, w: Column | str) -> Column:
    """Mean of ``x`` weighted by ``w``.

    Rows with a null ``x`` are dropped with their weight.  The result is null
    when no row remains, when the kept weights sum to zero, or when a kept row
    has a null weight.
    """
    if isinstance(x, str) and isinstance(w, str):
        xs, ws = _q(x), _q(w)
        return F.expr(
            f"CASE WHEN max(CASE WHEN {xs} IS NOT NULL AND {ws} IS NULL THEN 1 ELSE 0 END) = 1 "
            f"THEN CAST(NULL AS DOUBLE) ELSE try_divide(sum(CASE WHEN {xs} IS NOT NULL THEN {xs} * {ws} END), "
            f"sum(CASE WHEN {xs} IS NOT NULL THEN {ws} END)) END")
    xc, wc = _col(x), _col(w)
    kept = xc.isNotNull()
    num = F.sum(F.when(kept, xc * wc))
    den = F.sum(F.when(kept, wc))
    bad = F.max(F.when(kept & wc.isNull(), F.lit(1)).otherwise(F.lit(0)))
    return F.when(bad == 1, F.lit(None).cast("double")).otherwise(F.try_divide(num, den))


def guarded_weighted_mean(x: Column | str, w: Column | str) -> Column:
    """Weighted mean over rows where both values are present and ``w > 0``; else null."""
    xc, wc = _col(x), _col(w)
    kept = xc.isNotNull() & wc.isNotNull() & (wc > 0)
    return F.try_divide(F.sum(F.when(kept, xc * wc)), F.sum(F.when(kept, wc)))


def n_distinct_with_null(c: Column | str) -> Column:
    """Exact distinct count where null counts as one more value when present."""
    col = _col(c)
    return F.count_distinct(col) + F.max(F.when(col.isNull(), 1).otherwise(0))


def pct(numerator: Column | str, denominator: Column | str) -> Column:
    """100 * numerator / denominator as a double; null when the denominator is 0 or null."""
    if isinstance(numerator, str) and isinstance(denominator, str):
        return F.expr(f"try_divide(CAST({_q(numerator)} AS DOUBLE) * 100.0, {_q(denominator)})")
    return F.try_divide(_col(numerator).cast("double") * 100.0, _col(denominator))
