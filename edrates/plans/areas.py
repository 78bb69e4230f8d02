"""Descriptive queries over the board-and-quintile deprivation indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edrates.operators.ids import row_numbers
from edrates.operators.stats import box_statistics, correlation_pairs
from edrates.plans.catalog import Extracts
from edrates.plans.indicators import (AREA_INDICATORS_CTE, BOARD_INDICATORS_CTE,
                                      area_indicators, board_indicators)
from edrates.schemas import QUINTILES

MEAN_INDICATORS = ["Income_rate", "Employment_rate", "EMERG", "crime_rate", "drive_GP"]
CORRELATED_INDICATORS = ["Income_rate", "Employment_rate", "crime_rate", "ALCOHOL", "DRUG",
                         "EMERG", "drive_GP"]
SPREAD_INDICATORS = ["Income_rate", "EMERG", "crime_rate", "drive_GP"]
RANKED_MEASURES = ["Income_rate", "drive_GP"]


def indicator_means(area: DataFrame) -> DataFrame:
    """Plain mean over area rows of five indicators per quintile (null quintile included)."""
    return area.groupBy("Quintile").agg(F.count(F.lit(1)).alias("n_boards"),
                                        *[F.avg(c).alias(c) for c in MEAN_INDICATORS])


def indicator_correlations(area: DataFrame) -> DataFrame:
    """Pairwise-complete Pearson correlations between seven indicators, 2 places."""
    return correlation_pairs(area, CORRELATED_INDICATORS, 2)


def indicator_spread(area: DataFrame) -> DataFrame:
    """Box statistics of four indicators across boards for each quintile 1-5."""
    long = (area.where(F.col("Quintile").isin(QUINTILES))
            .select("Quintile", F.inline(F.array(*[
                F.struct(F.lit(c).alias("indicator"), F.col(c).alias("value"))
                for c in SPREAD_INDICATORS]))))
    return box_statistics(long, "value", ["indicator", "Quintile"]).select(
        "indicator", "Quintile", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker",
        "n_outliers")


def board_indicator_ranking(boards_ind: DataFrame, boards: DataFrame) -> DataFrame:
    """Boards ranked by income deprivation and by drive time to a GP, highest first."""
    long = (boards_ind.where(F.col("HB").isNotNull())
            .select("HB", F.inline(F.array(*[
                F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"))
                for m in RANKED_MEASURES]))))
    ranked = row_numbers(long, ["measure", F.col("value").desc_nulls_last(),
                                F.col("HB").asc()], "_n")
    first = ranked.groupBy("measure").agg(F.min("_n").alias("_first"))
    names = boards.select(F.col("HBT").alias("HB"), "HBName")
    return (ranked.join(F.broadcast(first), "measure").join(names, "HB", "left")
            .select("measure", "HB", "HBName", "value",
                    (F.col("_n") - F.col("_first") + 1).cast("int").alias("rank")))


def quintile_gaps(lookup: DataFrame, boards: DataFrame) -> DataFrame:
    """Board and quintile pairs with no zone, among boards that have any zone."""
    expected = (lookup.where(F.col("HB").isNotNull()).select("HB").distinct()
                .select("HB", F.explode(F.array(*[F.lit(q) for q in QUINTILES])).alias("Quintile")))
    present = lookup.select("HB", F.col("SIMD2020V2CountryQuintile").alias("Quintile"))
    names = boards.select(F.col("HBT").alias("HB"), "HBName")
    return (expected.join(present, ["HB", "Quintile"], "left_anti")
            .join(names, "HB", "left").select("HB", "Quintile", "HBName"))


def _area(x: Extracts) -> DataFrame:
    return area_indicators(x.raw("zone_indicators"), x.raw("zone_lookup"))


def indicator_means_job(spark: SparkSession, root: str) -> DataFrame:
    return indicator_means(_area(Extracts.of(spark, root)))


def indicator_correlations_job(spark: SparkSession, root: str) -> DataFrame:
    return indicator_correlations(_area(Extracts.of(spark, root)))


def indicator_spread_job(spark: SparkSession, root: str) -> DataFrame:
    return indicator_spread(_area(Extracts.of(spark, root)))


def board_indicator_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts.of(spark, root)
    return board_indicator_ranking(board_indicators(_area(x)), x.board_names())


def quintile_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts.of(spark, root)
    return quintile_gaps(x.raw("zone_lookup"), x.board_names())


# ---------------------------------------------------------------- reference SQL

INDICATOR_MEANS_SQL = (f"WITH {AREA_INDICATORS_CTE} SELECT Quintile, count(*) AS n_boards, "
                       + ", ".join(f"avg({c}) AS {c}" for c in MEAN_INDICATORS)
                       + " FROM area GROUP BY Quintile")

INDICATOR_CORRELATIONS_SQL = f"WITH {AREA_INDICATORS_CTE} " + " UNION ALL ".join(
    f"SELECT '{x}' AS x, '{y}' AS y, round_even(regr_sxy({y}, {x}) / "
    f"NULLIF(sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})), 0), 2) AS r, "
    f"CAST(regr_count({y}, {x}) AS BIGINT) AS n_pairs FROM area"
    for x in CORRELATED_INDICATORS for y in CORRELATED_INDICATORS)

INDICATOR_SPREAD_SQL = f"""
WITH {AREA_INDICATORS_CTE},
long AS ({" UNION ALL ".join(f"SELECT '{c}' AS indicator, Quintile, {c} AS value FROM area" for c in SPREAD_INDICATORS)}),
v AS (SELECT * FROM long WHERE Quintile IN (1, 2, 3, 4, 5) AND value IS NOT NULL),
q AS (SELECT indicator, Quintile, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY 1, 2)
SELECT q.indicator, q.Quintile, q.n, q.q1, q.median, q.q3,
       min(v.value) FILTER (WHERE v.value >= q.q1 - 1.5 * (q.q3 - q.q1) AND v.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(v.value) FILTER (WHERE v.value >= q.q1 - 1.5 * (q.q3 - q.q1) AND v.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE v.value < q.q1 - 1.5 * (q.q3 - q.q1) OR v.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN v USING (indicator, Quintile) GROUP BY 1, 2, 3, 4, 5, 6
"""

BOARD_INDICATOR_RANKING_SQL = f"""
WITH {BOARD_INDICATORS_CTE},
long AS ({" UNION ALL ".join(f"SELECT '{m}' AS measure, HB, {m} AS value FROM board_ind WHERE HB IS NOT NULL" for m in RANKED_MEASURES)})
SELECT l.measure, l.HB, d.AreaName AS HBName, l.value,
       CAST(row_number() OVER (PARTITION BY l.measure ORDER BY l.value DESC NULLS LAST, l.HB) AS INT) AS rank
FROM long l LEFT JOIN area_density d ON d.AreaType = 'Health board' AND d.AreaCode = l.HB
"""

QUINTILE_GAPS_SQL = """
WITH b AS (SELECT DISTINCT HB FROM zone_lookup WHERE HB IS NOT NULL),
e AS (SELECT b.HB, q.Quintile FROM b, (SELECT unnest([1, 2, 3, 4, 5]) AS Quintile) q)
SELECT e.HB, CAST(e.Quintile AS INT) AS Quintile, d.AreaName AS HBName
FROM e LEFT JOIN area_density d ON d.AreaType = 'Health board' AND d.AreaCode = e.HB
WHERE NOT EXISTS (SELECT 1 FROM zone_lookup l WHERE l.HB = e.HB AND l.SIMD2020V2CountryQuintile = e.Quintile)
"""
