"""Period codes of the extracts: ``yyyyMM`` months and ``yyyyMMdd`` week endings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(month: Column | str) -> Column:
    """First day of a ``yyyyMM`` integer month; null when it is not a valid month."""
    return F.try_to_date(_col(month).cast("string"), "yyyyMM")


def week_date(code: Column | str) -> Column:
    """Date of a ``yyyyMMdd`` integer; null when it is not a valid date."""
    return F.try_to_date(_col(code).cast("string"), "yyyyMMdd")


def sunday_week(d: Column | str) -> Column:
    """Week of the year with Sunday as the first day (0-53).

    Days before the year's first Sunday are week 0.
    """
    col = _col(d)
    return F.floor((F.dayofyear(col) + 7 - F.dayofweek(col)) / 7).cast("int")


def elapsed_index(d: Column | str, origin: Column) -> Column:
    """Days from ``origin`` to ``d`` divided by 30, as a double."""
    return F.datediff(_col(d), origin).cast("double") / 30.0
