"""Distribution statistics as aggregations: histograms, box statistics,
quantiles and pairwise correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def histogram(df: DataFrame, value: str, bins: int = 50, groups: Sequence[str] = ()) -> DataFrame:
    """Counts of ``value`` in ``bins`` equal bins per group, empty bins included.

    With minimum ``a`` and maximum ``b`` the bin width is ``w = (b - a)/(bins - 1)``;
    bin k (1..bins) is centred at ``a + (k - 1) w`` and covers
    ``(centre - w/2, centre + w/2]``.  Only the per-group range reaches the join:
    it is one row per group.
    """
    keys = list(groups)
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    ranges = vals.groupBy(*keys).agg(F.min("_v").alias("_a"), F.max("_v").alias("_b"))
    ranges = ranges.withColumn("_w", (F.col("_b") - F.col("_a")) / (bins - 1))
    if keys:
        binned = vals.join(ranges, keys)
    else:
        # one range for the whole column: scalar subqueries, no join at all
        binned = vals.withColumns({"_a": ranges.select("_a").scalar(),
                                   "_w": ranges.select("_w").scalar()})
    k = F.when(F.col("_w") == 0, F.lit(1)).otherwise(
        F.least(F.greatest(F.ceil((F.col("_v") - F.col("_a")) / F.col("_w") + 0.5), F.lit(1)),
                F.lit(bins))).cast("int")
    counts = binned.groupBy(*keys, k.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select(*keys, "_a", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, keys + ["bin"], "left")
            .select(*keys, "bin", (F.col("_a") + (F.col("bin") - 1) * F.col("_w")).alias("centre"),
                    F.coalesce(F.col("count"), F.lit(0)).alias("count")))


def box_statistics(df: DataFrame, value: str, groups: Sequence[str]) -> DataFrame:
    """Quartiles (linear interpolation), whiskers at the last values within
    1.5 IQR of the box, outlier count and n, per group; null values skipped."""
    keys = list(groups)
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    quart = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("_v", F.lit(0.25)).alias("q1"),
        F.percentile("_v", F.lit(0.5)).alias("median"),
        F.percentile("_v", F.lit(0.75)).alias("q3"))
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    inside = (F.col("_v") >= lo) & (F.col("_v") <= hi)
    whisk = vals.join(quart, keys).groupBy(*keys).agg(
        F.min(F.when(inside, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("_v"))).alias("upper_whisker"),
        F.count_if(~inside).alias("n_outliers"))
    return quart.join(whisk, keys).select(*keys, "n", "q1", "median", "q3", "lower_whisker",
                                          "upper_whisker", "n_outliers")


def correlation_pairs(df: DataFrame, columns: Sequence[str], digits: int | None = 2) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns``, pairwise complete.

    One aggregation computes all pairs.  ``r`` is null when fewer than two rows
    have both values or a variance is zero; it is rounded half to even.
    """
    cols = list(columns)
    items = []
    for x in cols:
        for y in cols:
            r = (f"try_divide(regr_sxy(`{y}`, `{x}`), "
                 f"sqrt(regr_sxx(`{y}`, `{x}`) * regr_syy(`{y}`, `{x}`)))")
            if digits is not None:
                r = f"bround({r}, {digits})"
            items.append(f"named_struct('x', '{x}', 'y', '{y}', 'r', {r}, "
                         f"'n_pairs', regr_count(`{y}`, `{x}`))")
    return df.agg(F.expr(f"array({', '.join(items)})").alias("_p")).select(F.inline("_p"))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    groups: Sequence[str] = ()) -> DataFrame:
    """Linear-interpolation quantiles (type 7) per group: one row per group and p."""
    keys = list(groups)
    q = df.groupBy(*keys).agg(F.percentile(F.col(value), F.array(*[F.lit(p) for p in probs]))
                              .alias("_q"))
    return q.select(*keys, F.inline(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs])
                                                 .alias("p"), F.col("_q").alias("value"))))


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                     groups: Sequence[str] = (), accuracy: int = 10000) -> DataFrame:
    """Quantiles from a mergeable sketch per group: rank error at most ``n / accuracy``.

    Each task keeps a bounded sketch, so memory does not grow with the group.
    Returns the group keys, ``p``, ``value`` and the group size ``n``.
    """
    keys = list(groups)
    q = df.groupBy(*keys).agg(
        F.percentile_approx(F.col(value), [float(p) for p in probs], accuracy).alias("_q"),
        F.count(F.col(value)).alias("n"))
    return q.select(*keys, "n", F.inline(F.arrays_zip(
        F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias("value"))))


def neighbour_variance_ratio(df: DataFrame, order_by: Sequence, value: str,
                             num_partitions: int | None = None) -> float:
    """Variance from differences of neighbouring values (in ``order_by`` order) over the variance.

    Rows are range-partitioned and sorted on ``order_by``; each task returns
    the sum of squared differences inside its partition plus its first and last
    value, and the differences across partition boundaries are added on the
    driver (one small row per partition).  A ratio near 1 means neighbours are
    no more alike than random pairs.
    """
    import numpy as np
    import pandas as pd

    spark = df.sparkSession
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.select(*order_by, F.col(value).cast("double").alias("_v"))
               .where(F.col("_v").isNotNull())
               .repartitionByRange(n_parts, *order_by).sortWithinPartitions(*order_by)
               .withColumn("_pid", F.spark_partition_id()))

    def part(batches):
        pid, s, first, last, cnt, tot, tot2 = None, 0.0, None, None, 0, 0.0, 0.0
        for pdf in batches:
            if len(pdf) == 0:
                continue
            v = pdf["_v"].to_numpy(dtype=float)
            pid = int(pdf["_pid"].iloc[0])
            if first is None:
                first = v[0]
            else:
                s += (v[0] - last) ** 2
            s += float(np.sum(np.diff(v) ** 2))
            last = v[-1]
            cnt += len(v)
            tot += float(v.sum())
            tot2 += float((v * v).sum())
        if pid is not None:
            yield pd.DataFrame({"pid": [pid], "s": [s], "first": [first], "last": [last],
                                "n": [cnt], "tot": [tot], "tot2": [tot2]})

    rows = sorted(ordered.mapInPandas(
        part, "pid int, s double, first double, last double, n long, tot double, tot2 double")
        .collect(), key=lambda r: r["pid"])
    n = sum(r["n"] for r in rows)
    if n < 3:
        return float("nan")
    s = sum(r["s"] for r in rows) + sum((b["first"] - a["last"]) ** 2 for a, b in zip(rows, rows[1:]))
    tot, tot2 = sum(r["tot"] for r in rows), sum(r["tot2"] for r in rows)
    var = (tot2 - tot * tot / n) / (n - 1)
    return (s / (2 * (n - 1))) / var if var > 0 else float("nan")
