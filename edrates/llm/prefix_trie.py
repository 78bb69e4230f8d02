"""Prefix trie of conversations: which openings they share, and what sharing them saves.

Every distinct sequence of first turns is a node.  The trie is built the way a van
Emde Boas layout cuts a tree: all sequences are cut at half their depth, the prefixes
above the cut get names, and the upper trie and the forest below it, whose tries hang
under those names, are built in the same way, all in one pass a level.  Equal
pieces become one row at every cut, so openings that very many conversations share
shrink at once.  Totals of subtrees then go up through the same cuts: each lower trie's
total is grafted onto the prefix it hangs under and the nodes above that one.  Both
ways take as many passes as the greatest depth has binary digits.

A prefix's name is a 128-bit fingerprint: the exclusive or of one hash for each turn
and its depth, so names of pieces combine to names of prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edrates.llm.tables import materialize, quoted

#: Conversation ids that one row of an id list may stand for.
_IDS_A_ROW_BITS = 10
_NAME = "struct<a: bigint, b: bigint>"


def _joined(name: Column, turn: Column) -> Column:
    """Name of a prefix with one more piece."""
    return F.struct(name["a"].bitwiseXOR(turn["a"]).alias("a"), name["b"].bitwiseXOR(turn["b"]).alias("b"))


def _sequences(turns: DataFrame, members: DataFrame | None, columns: tuple[str, str, str, str]) -> DataFrame:
    """Turns of each conversation in order, as hashes with text sizes: conv, turns."""
    conv, order, role, text = (F.col(quoted(c)) for c in columns)
    role, text = (F.coalesce(c.cast("string"), F.lit("")) for c in (role, text))
    turn = F.struct(order.alias("at"), F.xxhash64(F.lit(1), role, text).alias("a"),
                    F.xxhash64(F.lit(2), role, text).alias("b"), F.octet_length(text).cast("long").alias("bytes"))
    placed = F.transform(F.sort_array(F.collect_list("turn")), lambda t, i: F.struct(
        F.xxhash64(t["a"], i).alias("a"), F.xxhash64(t["b"], i).alias("b"), t["bytes"].alias("bytes")))
    found = (turns.select(conv.cast("long").alias("conv"), turn.alias("turn")).where("conv is not null")
             .groupBy("conv").agg(placed.alias("turns")))
    if members is None:
        return found
    every = members.select(F.col(quoted(members.columns[0])).cast("long").alias("conv")).where("conv is not null").distinct()
    none = F.array().cast("array<struct<a: bigint, b: bigint, bytes: bigint>>")
    return every.join(found, "conv", "left").select("conv", F.coalesce("turns", none).alias("turns"))


def _cut(tries: DataFrame, half: int) -> DataFrame:
    """Pieces above and below a cut after ``half`` turns; equal pieces become one row."""
    upper = F.slice("turns", 1, half)
    name = F.aggregate(upper, F.col("root"), _joined)
    below = F.struct(name.alias("root"), (F.col("depth") + half).alias("depth"),
                     F.slice("turns", half + 1, half).alias("turns"))
    above = F.struct("root", "depth", upper.alias("turns"))
    pieces = F.when(F.size("turns") > half, F.array(above, below)).otherwise(F.array(above))
    return (tries.select(F.explode(pieces).alias("p"), "n_convs", "first").groupBy("p.root", "p.depth", "p.turns")
            .agg(F.sum("n_convs").alias("n_convs"), F.min("first").alias("first")))


def _grafts(tries: DataFrame, half: int) -> DataFrame:
    """Prefixes that tries hang under: root of the upper trie, cut, and the nodes from root to cut."""
    path = F.aggregate(
        F.slice("turns", 1, half), F.struct(F.col("root").alias("at"), F.array().cast(f"array<{_NAME}>").alias("path")),
        lambda acc, t: F.struct(_joined(acc["at"], t).alias("at"),
                                F.concat(acc["path"], F.array(_joined(acc["at"], t))).alias("path")))
    return (tries.where(F.size("turns") > half).select("root", path.alias("p"))
            .groupBy(F.col("p.at").alias("cut")).agg(F.first("root").alias("root"), F.first("p.path").alias("path")))


def _end_hashes(sequences: DataFrame) -> DataFrame:
    """Conversations that end at each node: name, hash of their ids in order.

    Ids are listed in rows of at most 1,024 neighbouring numbers, which then pass
    through the hash one after the other, so that memory doesn't depend on how many
    conversations are equal.
    """
    start = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    rows = (sequences.select(F.aggregate("turns", start, _joined).alias("name"), "conv")
            .groupBy("name", F.shiftright("conv", _IDS_A_ROW_BITS).alias("block"))
            .agg(F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"),
                 F.count(F.lit(1)).alias("n")))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, total, digest = None, 0, None
        for batch in batches:
            done = []
            for a, b, ids, n in zip(*(column.to_pylist() for column in batch.columns)):
                if (a, b) != now:
                    if now:
                        done.append((*now, total, digest.hexdigest()))
                    now, total, digest = (a, b), 0, sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
                total += n
            if done:
                yield _batch(done)
        if now:
            yield _batch([(*now, total, digest.hexdigest())])

    return (rows.select("name.a", "name.b", "block", "ids", "n").repartition("a", "b").sortWithinPartitions("a", "b", "block")
            .select("a", "b", "ids", "n").mapInArrow(hashed, "a long, b long, n_ends long, ends_sha256 string")
            .select(F.struct("a", "b").alias("name"), "n_ends", "ends_sha256"))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      names=["a", "b", "n_ends", "ends_sha256"])


def conversation_trie(turns: DataFrame, members: DataFrame | None = None, conv_col: str = "conv_id",
                      order_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns``.

    ``conv_id``: smallest conversation with that opening; ``depth``: its number of
    turns, 0 for the root; ``parent_conv_id``: smallest conversation with one turn
    less, null for the root; ``n_convs``: conversations with the opening; ``n_children``;
    ``n_leaves``: openings in the subtree that nothing continues; ``saved_tokens``: bytes
    of text in the subtree that need no second copy; ``n_ends`` and ``ends_sha256``:
    conversations that end here, counted and as a hash of their ids in ascending order,
    joined by commas.

    Turns are ordered by ``order_col``, nulls first; turns in the same place are ordered by
    their content's hash, and repeated rows stay repeated turns.  A null role or text is an
    empty one; turns without a conversation id are left out.  ``members`` may name in
    its first column conversations that have no turns.  Without any conversation the result
    is empty.  A task holds one conversation's turns at a time, as 24 bytes each.
    """
    sequences = materialize(_sequences(turns, members, (conv_col, order_col, role_col, text_col)), "turn-sequences")
    deepest = sequences.agg(F.max(F.size("turns"))).first()[0] or 0
    levels = max(deepest - 1, 0).bit_length()
    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    tries = (sequences.groupBy(root.alias("root"), F.lit(0).alias("depth"), "turns")
             .agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv").alias("first")))
    tries = materialize(tries, "tries")
    top = tries.agg(F.sum("n_convs").alias("n_convs"), F.min("first").alias("first")).where("n_convs > 0")

    grafts = []
    for level in range(levels, 0, -1):
        half = 1 << (level - 1)
        grafts.append(_grafts(tries, half))
        tries = materialize(_cut(tries, half), "tries")

    ends = materialize(_end_hashes(sequences), "conversation-ends")
    last = F.element_at("turns", 1)
    nodes = (tries.where(F.size("turns") == 1)
             .select(_joined(F.col("root"), last).alias("name"), F.col("root").alias("parent"), F.col("depth") + 1,
                     "n_convs", "first", last["bytes"].alias("bytes"))
             .toDF("name", "parent", "depth", "n_convs", "first", "bytes"))
    nodes = nodes.unionByName(top.select(root.alias("name"), F.lit(None).cast(_NAME).alias("parent"), F.lit(0).alias("depth"),
                                         "n_convs", "first", F.lit(0).cast("long").alias("bytes")))
    nothing = sha256(b"").hexdigest()
    nodes = (nodes.join(ends, "name", "left")
             .withColumns({"n_ends": F.coalesce("n_ends", F.lit(0)), "ends_sha256": F.coalesce("ends_sha256", F.lit(nothing))}))
    nodes = materialize(nodes.withColumns({
        "leaves": (F.col("n_ends") == F.col("n_convs")).cast("long"),
        "saved": (F.col("n_convs") - 1) * F.col("bytes")}), "trie-nodes")

    # totals of all tries of one height, by the node they hang under; each pass doubles the height
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("name"))
    below = materialize(children.agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"),
                                     F.count(F.lit(1)).alias("children")), "trie-totals")
    zero = F.lit(0).cast("long")
    shares = below.select("name", zero.alias("leaves"), zero.alias("saved"), "children")
    for graft in reversed(grafts):
        hung = materialize(graft.join(below.withColumnRenamed("name", "cut"), "cut")
                           .select("root", "path", "leaves", "saved"), "grafts")
        shares = shares.unionByName(hung.select(F.explode("path").alias("name"), "leaves", "saved", zero.alias("children")))
        below = materialize(below.select("name", "leaves", "saved")
                            .unionByName(hung.select(F.col("root").alias("name"), "leaves", "saved"))
                            .groupBy("name").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")), "trie-totals")
    shares = shares.unionByName(below.where(F.col("name") == root).select("name", "leaves", "saved", zero.alias("children")))
    totals = shares.groupBy("name").agg(*[F.sum(c).alias(f"sub_{c}") for c in ("leaves", "saved", "children")])
    parents = nodes.select(F.col("name").alias("parent"), F.col("first").alias("parent_conv_id"))
    total = {c: F.coalesce(f"sub_{c}", zero) for c in ("leaves", "saved", "children")}
    return (nodes.join(totals, "name", "left").join(parents, "parent", "left")
            .select(F.col("first").alias("conv_id"), F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
                    total["children"].alias("n_children"), (F.col("leaves") + total["leaves"]).alias("n_leaves"),
                    (F.col("saved") + total["saved"]).alias("saved_tokens"), "ends_sha256", "n_ends"))
