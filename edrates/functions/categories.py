"""Ordered categories: restricting to known levels, bands and hour blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from edrates.schemas import AGE_BAND_LOWER, AGE_BANDS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keep_levels(c: Column | str, levels: Sequence) -> Column:
    """The value when it is exactly one of ``levels``, else null."""
    col = _col(c)
    return F.when(col.isin(list(levels)), col)


def level_position(c: Column | str, levels: Sequence) -> Column:
    """1-based position of the value in ``levels``; null when absent."""
    col = _col(c)
    expr = None
    for i, level in enumerate(levels, start=1):
        expr = F.when(col == F.lit(level), F.lit(i)) if expr is None else expr.when(
            col == F.lit(level), F.lit(i))
    return expr


def band_order(c: Column | str) -> Column:
    """Position (1-6) of an age band, youngest first."""
    return level_position(c, AGE_BANDS)


def age_band(years: Column | str) -> Column:
    """Age band of an age in whole years; null stays null."""
    col = _col(years)
    expr = F.when(col.isNull(), F.lit(None).cast("string"))
    for lower, label in reversed(list(zip(AGE_BAND_LOWER, AGE_BANDS))):
        expr = expr.when(col >= lower, F.lit(label))
    return expr


def hour_block(hour: Column | str, width: int = 4) -> Column:
    """Block number of an hour of day: 1 for hours 0-3, ..., 6 for 20-23; null outside."""
    col = _col(hour)
    return F.when((col >= 0) & (col <= 23), (F.floor(col / width) + 1).cast("int"))
