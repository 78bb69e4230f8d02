"""Column-level helpers: each takes and returns ``pyspark.sql.Column`` values."""

from edrates.functions.aggregates import (guarded_weighted_mean, n_distinct_with_null,
                                          pct, sum_or_null, total, weighted_mean)
from edrates.functions.categories import (age_band, band_order, hour_block,
                                          keep_levels, level_position)
from edrates.functions.missing import is_missing, recode_unknown, trim_space
from edrates.functions.periods import (elapsed_index, month_start, sunday_week,
                                       week_date)

__all__ = [
    "age_band", "band_order", "elapsed_index", "guarded_weighted_mean", "hour_block",
    "is_missing", "keep_levels", "level_position", "month_start", "n_distinct_with_null",
    "pct", "recode_unknown", "sum_or_null", "sunday_week", "total", "trim_space",
    "week_date", "weighted_mean"]
