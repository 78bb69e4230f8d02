"""Near-duplicate documents by SimHash, searched through a Gray-order hierarchical index.

A fingerprint has a bit for each bit that is set in over half of the text's
shingle hashes.  Documents whose fingerprints differ in few bits are linked, and
linked documents form a group.

The search never compares all fingerprints.  Those within ``max_bits`` of each
other agree on at least one of ``max_bits + 1`` blocks of bits, so the index has
an upper node per block and pattern, and a node with too many fingerprints is
split the same way on its remaining bits.  Inside a node, fingerprints are
sorted by Gray rank, which puts similar ones side by side; runs of neighbours
form tree nodes that keep the bits all members share.  Two nodes whose shared
bits already differ too much are dropped with everything below them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edrates.llm.components import component_roots
from edrates.llm.tables import materialize, quoted, read_table, same_row, with_row_key
from edrates.llm.text_arrays import LOWER, SPACE_BYTES, find_words, text_slices

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Fingerprints that one node of the index holds before it is split on further bits.
NODE_SIZE = 8192
_FAN_OUT = 4
#: Node pairs examined at once; bounds the memory of a task.
_PAIRS_AT_ONCE = 1 << 19


def _fingerprints_of(column: pa.Array, shingle_words: int) -> np.ndarray:
    out = np.zeros(len(column), np.uint64)
    for piece in text_slices(column):
        words = find_words(piece, ~SPACE_BYTES)
        counts = np.diff(words.offsets)
        shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
        if not shingles.sum():
            continue
        # one space between words, A-Z lower-cased
        gap = SPACE_BYTES[piece.data]
        kept = ~gap
        kept[words.ends[words.ends < len(gap)]] = True
        text = LOWER[piece.data]
        text[gap] = 0x20
        text = text[kept].tobytes()
        lengths = words.ends - words.starts
        at = np.searchsorted(np.flatnonzero(kept), words.starts)
        ends = at + lengths
        first = np.repeat(words.offsets[:-1] - np.cumsum(shingles) + shingles, shingles) + np.arange(shingles.sum())
        last = first + np.repeat(np.minimum(counts, shingle_words), shingles) - 1
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(text[s:e], HASH_SEED) for s, e in zip(at[first].tolist(), ends[last].tolist())),
                             np.uint64, len(first))
        filled = np.flatnonzero(shingles)
        heads = (np.cumsum(shingles) - shingles)[filled]
        for bit in range(64):
            ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), heads)
            out[piece.first + filled] |= (2 * ones > shingles[filled]).astype(np.uint64) << np.uint64(bit)
    return out


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a long; 0 for null and for texts without words."""

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            yield pa.array(_fingerprints_of(column, shingle_words).view(np.int64))

    return simhash(text)


def gray_rank(code: Column) -> Column:
    """Position of a bit pattern in the Gray sequence, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def _block_masks(mask: int, blocks: int) -> list[int]:
    """``mask`` joined with each of ``blocks`` equal shares of its free bits, as signed longs."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    out = []
    for part in np.array_split(free, blocks):
        wider = mask | sum(1 << int(bit) for bit in part)
        out.append(wider - (1 << 64) if wider >> 63 else wider)
    return out


def _upper_nodes(codes: DataFrame, masks: list[int], max_bits: int) -> DataFrame:
    """A row per fingerprint and node one level below the nodes of ``masks``."""
    below = codes.sparkSession.createDataFrame(
        [(mask, _block_masks(mask % (1 << 64), max_bits + 1)) for mask in masks], "mask long, below array<long>")
    return (codes.join(F.broadcast(below), "mask").select("code", F.explode("below").alias("mask"))
            .withColumn("pattern", F.col("mask").bitwiseAND(F.col("code"))))


def _index(codes: DataFrame, max_bits: int, node_size: int) -> DataFrame:
    """Rows (mask, pattern, code) such that codes within ``max_bits`` meet in some node."""
    small, big, masks = None, codes.withColumn("mask", F.lit(0).cast("long")), [0]
    while True:
        level = _upper_nodes(big.select("code", "mask"), masks, max_bits)
        over = materialize(level.groupBy("mask", "pattern").count().where(F.col("count") > node_size)
                           .drop("count"), "index-nodes")
        masks = [r[0] for r in over.select("mask").distinct().collect()]
        fits = level.join(over, ["mask", "pattern"], "left_anti") if masks else level
        small = fits if small is None else small.unionByName(fits)
        if not masks:
            return small
        big = materialize(level.join(over, ["mask", "pattern"], "left_semi"), "index-level")


def _tree(codes: np.ndarray, group: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Levels from leaves to one node per group: members' common ones, any ones, first child, end of children."""
    leaf = np.arange(len(codes))
    levels = [(codes, codes, leaf, leaf + 1)]
    while len(group) > 1 and (group[1:] == group[:-1]).any():
        heads = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        place = np.arange(len(group)) - np.repeat(heads, np.diff(np.append(heads, len(group))))
        first = np.flatnonzero(place % _FAN_OUT == 0)
        ones, some = levels[-1][:2]
        levels.append((np.bitwise_and.reduceat(ones, first), np.bitwise_or.reduceat(some, first),
                       first, np.append(first[1:], len(group))))
        group = group[first]
    return levels


def _join_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of a[i] and b[i]; ``roots`` holds each item's smallest member."""
    while len(a):
        x, y = roots[a], roots[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (roots != (up := roots[roots])).any():
            roots[:] = up


def local_groups(codes: np.ndarray, group: np.ndarray, max_bits: int) -> np.ndarray:
    """For each code the index of the first code it is linked with, directly or not.

    ``group`` numbers index nodes; codes of a node are neighbours and in Gray order.
    """
    levels = _tree(codes, group)
    roots = np.arange(len(codes))
    top = np.arange(len(levels[-1][0]))
    work = [(len(levels) - 1, top, top)] if len(codes) else []
    while work:
        level, u, v = work.pop()
        if len(u) > _PAIRS_AT_ONCE:
            half = len(u) // 2
            work += [(level, u[:half], v[:half]), (level, u[half:], v[half:])]
            continue
        if level == 0:
            _join_roots(roots, u, v)
            continue
        _, _, first, end = levels[level]
        ones, some, _, _ = levels[level - 1]
        for i in range(_FAN_OUT):
            for j in range(_FAN_OUT):
                x, y = first[u] + i, first[v] + j
                there = (x < end[u]) & (y < end[v]) & ((u != v) | (i < j) | ((i == j) & (level > 1)))
                x, y = x[there], y[there]
                # bits that all of x have and none of y, or the other way round
                apart = (ones[x] & ~some[y]) | (ones[y] & ~some[x])
                near = np.bitwise_count(apart) <= max_bits
                if near.any():
                    work.append((level - 1, x[near], y[near]))
    return roots


def fingerprint_links(codes: DataFrame, max_bits: int = MAX_BITS, node_size: int = NODE_SIZE) -> DataFrame:
    """Links that join all codes (one long column) within ``max_bits`` of each other into groups.

    Every pair within the distance is connected by the links, though not each by a
    link of its own: a node of n codes gives fewer than n links.
    """
    codes = codes.toDF("code").where("code is not null").distinct()
    nodes = _index(codes, max_bits, node_size)
    spread = (nodes.repartition("mask", "pattern")
              .sortWithinPartitions("mask", "pattern", gray_rank(F.col("code"))))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((0, 3), np.int64)  # the last node of a batch may go on in the next

        def links(rows: np.ndarray) -> pa.RecordBatch:
            new = np.any(rows[1:, :2] != rows[:-1, :2], axis=1)
            group = np.concatenate([[0], np.cumsum(new)])[:len(rows)]
            roots = local_groups(rows[:, 2].view(np.uint64), group, max_bits)
            linked = roots != np.arange(len(rows))
            return pa.RecordBatch.from_arrays(
                [pa.array(rows[linked, 2]), pa.array(rows[roots[linked], 2])], names=["a", "b"])

        for batch in batches:
            rows = np.concatenate([rest, np.stack([batch.column(k).to_numpy() for k in range(3)], 1)])
            if len(rows):
                inner = np.flatnonzero(np.any(rows[:, :2] != rows[-1, :2], axis=1))
                cut = inner[-1] + 1 if len(inner) else 0
                rest = rows[cut:]
                if cut:
                    yield links(np.ascontiguousarray(rows[:cut]))
        if len(rest):
            yield links(np.ascontiguousarray(rest))

    return spread.select("mask", "pattern", "code").mapInArrow(link, "a long, b long")


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """Fingerprint of every row (row_id, row_text, code), and the group of every fingerprint (code, root, component_id)."""
    coded = materialize(with_row_key(docs, id_col, text_col).select(
        "row_id", "row_text", fingerprint(F.col(quoted(text_col)), shingle_words).alias("code")), "fingerprints")
    smallest = materialize(coded.groupBy("code").agg(F.min("row_id").alias("id")), "fingerprint-ids")
    roots = component_roots(fingerprint_links(smallest.select("code"), max_bits))
    member = (smallest.join(roots.withColumnRenamed("node", "code"), "code", "left")
              .withColumn("root", F.coalesce("root", "code")))
    named = member.groupBy("root").agg(F.min("id").alias("component_id"))
    return coded, materialize(member.join(named, "root").select("code", "root", "component_id"), "fingerprint-groups")


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every row: ``id_col``, ``code`` (long), ``component_id``.

    ``component_id`` is the smallest id in the group.  Null and wordless texts have
    fingerprint 0 and are linked like any other; rows with a null id are grouped
    but never name a group, so a group of such rows only has a null component.
    """
    coded, classes = _grouped(docs, id_col, text_col, shingle_words, max_bits)
    return coded.join(classes, "code").select(F.col("row_id").alias(id_col), "code", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near copies: the one with the smallest id, null ids last.

    Rows are told apart by id and text, so texts that share an id are documents of
    their own; a hash of the text decides between them.  Of rows that repeat both, one stays.
    """
    coded, classes = _grouped(docs, id_col, text_col, shingle_words, max_bits)
    order = F.struct(F.col("row_id").isNull().alias("last"), "row_id", "row_text")
    first = materialize(coded.join(classes, "code").groupBy("root").agg(F.min(order).alias("r"))
                        .select("r.row_id", "r.row_text"), "first-copies")
    kept = docs.join(first.hint("shuffle_hash"), same_row(docs, first, id_col, text_col), "left_semi")
    repeated = coded.groupBy("row_id", "row_text").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates([id_col, text_col])


def simhash_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy group and fingerprint of every document."""
    groups = near_copy_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
