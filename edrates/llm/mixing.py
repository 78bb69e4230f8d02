"""Mixing sources to target weights under a limit of epochs (capped water-filling).

Sources first share the wanted number of words by weight.  A source whose share
exceeds its words times ``max_epochs`` is held at that limit, and what it gives up
goes to the others by weight, until no share exceeds its limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edrates.llm.tables import free_name, materialize, quoted, read_table
from edrates.operators.ids import row_numbers

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2.0
SEED = 7
#: Parts of a source's seeded order; only the part at the cut is looked at document by document.
_PARTS = 4096
#: Share of a source's target that may be missed so that the document at its cut stays whole.
MAX_MISS = 0.01


def word_count(text: Column) -> Column:
    """Number of words between ASCII spaces and control characters; 0 for null."""
    spaced = F.translate(text, "\t\n\x0b\x0c\r", "     ")
    return F.coalesce(F.regexp_count(spaced, F.lit("[^ ]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Words each source should give: ``sizes`` (source, source_size) with ``target``.

    Sources in code-point order, null last, take the weights in turn.  When every
    source is at its limit, the targets stay below the wanted total.
    """
    ranked = row_numbers(sizes, ["source"], "rank")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = materialize(ranked.select(
        "source", "source_size", (F.col("source_size") * float(max_epochs)).alias("limit"),
        F.element_at(cycle, ((F.col("rank") - 1) % len(weights) + 1).cast("int")).alias("weight")), "source-weights")
    wanted = total_share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, None
    while True:
        over = F.col("limit") < F.col("weight") * F.lit(level)
        row = ranked.agg(F.count_if(over), F.sum(F.when(over, F.col("limit")).otherwise(0.0)),
                         F.sum(F.when(over, 0.0).otherwise(F.col("weight")))).first()
        if row[0] == full or not row[2]:
            break
        full, level = row[0], (wanted - row[1]) / row[2]
    target = F.least("limit", F.col("weight") * F.lit(level)) if row[2] else F.col("limit")
    return ranked.select("source", "source_size", target.alias("target"))


def _order(key: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), key)


def plan_mix(sized: DataFrame, seed: int = SEED, **shares) -> DataFrame:
    """What to take of each document: ``sized`` (key, source, size) becomes a table for ``apply_mix``.

    A source repeats all its documents ``floor(target / source_size)`` times.  The
    words still missing come from one more repetition of its documents in a seeded
    order.  The document at the cut is taken whole or not at all, whichever is nearer,
    unless that misses the target by more than ``MAX_MISS``; only then it gives just the
    words that are left.  Documents of equal key share one place in the order.  The result
    has a row per source with that cut, so it never grows with the documents.
    """
    placed = sized.withColumns({"place": _order(F.col("key"), seed)})
    placed = placed.withColumn("part", F.pmod("place", F.lit(_PARTS)))
    parts = materialize(placed.groupBy("source", "part").agg(F.sum("size").alias("size")), "mix-parts")
    targets = materialize(source_targets(parts.groupBy("source").agg(F.sum("size").alias("source_size")), **shares),
                          "mix-targets")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs.cast("long")).withColumn(
        "rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
    full = (F.col("source_size") > 0) & (F.col("rest") >= F.col("source_size"))  # what is left rounds to one more repetition
    targets = targets.withColumns({"epochs": F.col("epochs") + full.cast("long"), "rest": F.when(full, 0).otherwise(F.col("rest"))})

    same = F.col("source").eqNullSafe(F.col("t_source"))
    t = targets.withColumnRenamed("source", "t_source")
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    at = (parts.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
          .join(t, same).where("before <= rest and rest < before + size")
          .select("t_source", "part", (F.col("rest") - F.col("before")).alias("left"),
                  (F.col("target") * MAX_MISS).alias("miss")))
    at = materialize(at, "mix-cut-parts")

    # documents of equal place share what is left between them
    ties = (placed.join(at.withColumnRenamed("part", "t_part"), same & (F.col("part") == F.col("t_part")))
            .groupBy("source", "part", "place", "left", "miss").agg(F.sum("size").alias("size")))
    upto = Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    taken, missing = F.col("left") - F.col("before"), F.col("before") + F.col("size") - F.col("left")
    share = (F.when((missing <= taken) & (missing <= F.col("miss")), 1.0).when(taken <= F.col("miss"), 0.0)
             .when(missing <= F.col("miss"), 1.0).otherwise(taken / F.col("size")))
    cut = (ties.withColumn("before", F.coalesce(F.sum("size").over(upto), F.lit(0)))
           .where("before <= left and left < before + size")
           .select(F.col("source").alias("c_source"), "part", F.col("place"), share.alias("share")))
    out = t.join(cut, F.col("t_source").eqNullSafe(F.col("c_source")), "left").drop("c_source")
    return materialize(out.select("t_source", "source_size", "target", "epochs",
                                  F.struct("part", "place", "share").alias("cut")), "mix-plan")


def _extra(size: Column, place: Column, cut: Column) -> Column:
    """Words of the last, incomplete repetition: all before the cut, a share at it, none after it."""
    part = F.pmod(place, F.lit(_PARTS))
    ahead = (part < cut["part"]) | ((part == cut["part"]) & (place < cut["place"]))
    return F.when(ahead, size).when(place == cut["place"], F.floor(size * cut["share"])).otherwise(0).cast("long")


def document_shares(sized: DataFrame, plan: DataFrame, seed: int = SEED) -> DataFrame:
    """``sized`` with its source's ``source_size``, ``target``, ``epochs`` and the ``extra`` words of the last one."""
    extra = _extra(F.col("size"), _order(F.col("key"), seed), F.col("cut"))
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("t_source")))
            .withColumn("extra", extra).drop("cut", "t_source"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = SEED, **shares) -> DataFrame:
    """The mixed corpus: a row of ``docs`` for each repetition, numbered from 1.

    The last repetition of the document at a source's cut may hold its first words
    only (see ``plan_mix``).  Documents without words add nothing to any target and are left out.
    """
    names = {n: free_name(docs, n) for n in ("key", "source", "size", "extra", "epochs")}
    text = F.col(quoted(text_col))
    sized = docs.select(F.struct(*[F.col(quoted(c)) for c in docs.columns]).alias("row"),
                        F.xxhash64(quoted(id_col), quoted(text_col)).alias("key"), F.col(quoted(source_col)).alias("source"),
                        word_count(text).alias("size"))
    plan = plan_mix(materialize(sized.drop("row"), "document-sizes"), seed, **shares)
    taken = document_shares(sized, plan, seed).where("size > 0")
    number = free_name(docs, "repetition")
    copies = F.col("epochs") + (F.col("extra") > 0).cast("long")
    rows = (taken.where(copies > 0).withColumn("n", F.explode(F.sequence(F.lit(1).cast("long"), copies)))
            .withColumn("short", (F.col("n") > F.col("epochs")) & (F.col("extra") < F.col("size"))))
    whole = F.col("row")[text_col]
    # pieces that each begin with a word; space before the first word belongs to it
    pieces = F.split(whole, r"(?<=[\t-\r ])(?=[^\t-\r ])")
    lead = F.when(whole.rlike(r"^[\t-\r ]"), 1).otherwise(0)
    first = F.array_join(F.slice(pieces, F.lit(1), (F.col("extra") + lead).cast("int")), "")
    columns = [F.when(F.col("short"), first).otherwise(whole).alias(c) if c == text_col
               else F.col("row")[c].alias(c) for c in docs.columns]
    return rows.select(*columns, F.col("n").alias(number))


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    docs = read_table(spark, root, "documents")
    sized = materialize(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "source", word_count(F.col("text")).alias("size")),
                        "document-sizes")
    shares = document_shares(sized, plan_mix(sized))
    return shares.select("doc_id", "size", "source_size", "target",
                         (F.col("epochs") * F.col("size") + F.col("extra")).alias("taken"), "source")
