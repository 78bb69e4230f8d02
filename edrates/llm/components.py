"""Connected components of a link table, as repeated joins (large star, small star)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edrates.llm.tables import materialize


def _signature(links: DataFrame) -> tuple:
    """Row count and order-free checksum, to see whether a pass changed anything."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two long columns, one row per link in either direction.  The
    result has ``node`` and ``root`` for every node that isn't its own root.
    Each pass hangs a node's neighbours under its smallest neighbour; the
    smallest is an aggregate and the neighbours a join, so a node with very many
    links is split over tasks.  The number of passes grows with the logarithm
    of the longest chain.
    """
    a, b = links.columns
    stars = materialize(links.where(F.col(a) != F.col(b))
                        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    before = None
    while (now := _signature(stars)) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(smallest, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        large = materialize(large, "links")
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").select(F.explode(F.array(
            F.struct(F.col("u").alias("u"), F.col("m").alias("v")),
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("s"))
            .select("s.u", "s.v").where("u != v").distinct())
        stars = materialize(small, "links")
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root"))
