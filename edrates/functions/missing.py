"""Missing-value handling for text columns of the extracts.

Extracts spell a missing value as null, an empty string, ``":"`` or a colon
padded with white space or tabs.  A value is missing when it is null or trims
(spaces, tabs, carriage returns, newlines) to ``""`` or ``":"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space removed when trimming text: space, tab, carriage return, newline.
TRIM_PATTERN = r"^[ \t\r\n]+|[ \t\r\n]+$"
#: Trimmed text that means "no value".
MISSING_TOKENS = ["", ":"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs and newlines."""
    return F.regexp_replace(_col(c), TRIM_PATTERN, "")


def is_missing(c: Column | str) -> Column:
    """True when the value is null or is text that trims to ``""`` or ``":"``."""
    if isinstance(c, str):
        return F.expr(f"`{c}` IS NULL OR regexp_replace(CAST(`{c}` AS STRING), "
                      f"'^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '') IN ('', ':')")
    col = _col(c)
    return col.isNull() | trim_space(col.cast("string")).isin(MISSING_TOKENS)


def recode_unknown(c: Column | str, label: str = "Not Known") -> Column:
    """Replace a missing value by ``label``; other values stay exactly as given."""
    if isinstance(c, str):
        return F.when(is_missing(c), F.lit(label)).otherwise(F.col(c))
    col = _col(c)
    return F.when(is_missing(col), F.lit(label)).otherwise(col)
