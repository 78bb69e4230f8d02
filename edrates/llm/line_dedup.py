"""Removal of line passages that repeat across documents.

Rolling hashes over the hashes of neighbouring lines cut each text into chunks, whose
borders depend on the lines beside them only, so a passage gives the same chunks
wherever it stands.  A repeated chunk leads to its first place: in the document with
the smallest id, and there the topmost.  From it the match with that document is
compared byte by byte and extended line by line both ways, so a passage is found whole.

A passage of few lines may hold no whole chunk.  So what chunks left is searched again
by the shortest windows of lines, from each line on and up to each line, that have enough
words for a passage: whatever repeats and is long enough consists of such windows.
Passages are cut out everywhere but at the first place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edrates.llm.tables import free_name, materialize, quoted, read_table, same_row, with_row_key
from edrates.llm.text_arrays import SPACE_BYTES, TextSlice, find_words, run_hashes, span_hashes, text_of, text_slices

#: Shorter passages are never removed: single stock phrases are no passages.
MIN_WORDS = 20
#: A line of so many words is a passage by itself.
LONG_LINE_WORDS = 50
#: Lines of a chunk, on average.
CHUNK_LINES = 4
_SET_BITS = 24


@dataclass
class LineRuns:
    """Runs of lines of a slice's texts: lines ``starts..ends``, counted over the slice; text k has lines ``offsets[k]..offsets[k + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    chunk: np.ndarray
    offsets: np.ndarray

    def where(self, kept: np.ndarray) -> LineRuns:
        """The flagged runs only."""
        return LineRuns(self.starts[kept], self.ends[kept], self.hashes[kept], self.chunk[kept], self.offsets)


def line_runs(piece: TextSlice) -> LineRuns:
    """The chunks and the shortest windows that have enough words for a passage, in the order of their texts."""
    breaks = np.flatnonzero(piece.data == 10)
    starts, ends = np.sort(np.append(breaks + 1, piece.bounds[:-1])), np.sort(np.append(breaks, piece.bounds[1:]))
    offsets = np.searchsorted(breaks, piece.bounds) + np.arange(len(piece.bounds))
    lines = span_hashes(piece.data, starts, ends)
    words = np.append(0, np.cumsum(np.diff(np.searchsorted(find_words(piece, ~SPACE_BYTES).starts, np.append(starts, len(piece.data))))))
    at = np.arange(len(lines))
    text_end = offsets[1:][text_of(offsets)]

    border = np.append(run_hashes(lines, at[:-1], at[:-1] + 2) % np.uint64(CHUNK_LINES) == 0, True)
    border[offsets[1:] - 1] = True
    chunk_ends = np.flatnonzero(border) + 1
    chunks = np.append(0, chunk_ends[:-1]), chunk_ends
    whole = (words[chunks[1]] - words[chunks[0]] >= MIN_WORDS) & (chunks[1] - chunks[0] > 1)

    # the fewest lines with enough words, two at least: from each line on, and up to each line
    own = np.diff(words)
    reach = np.maximum(np.searchsorted(words, words[:-1] + MIN_WORDS), at + 2)
    back = np.minimum(np.searchsorted(words, words[1:] - MIN_WORDS, "right") - 1, at - 1)
    onward, upward = (own > 0) & (reach <= text_end), (own > 0) & (back >= offsets[:-1][text_of(offsets)])
    upward[upward] = (own[back[upward]] > 0) & (reach[back[upward]] != at[upward] + 1)
    long_lines = own >= LONG_LINE_WORDS
    first = np.concatenate([chunks[0][whole], at[onward], back[upward], at[long_lines]])
    last = np.concatenate([chunks[1][whole], reach[onward], at[upward] + 1, at[long_lines] + 1])
    order = np.argsort(first, kind="stable")
    return LineRuns(first[order], last[order], run_hashes(lines, first, last)[order], (np.arange(len(first)) < whole.sum())[order], offsets)


def line_anchors(docs: DataFrame, id_col: str, text_col: str, among: Broadcast | None = None) -> DataFrame:
    """Runs of lines that may repeat: row_id, row_text, ``first`` and ``last`` line (from 1), ``hash``, whether it is a ``chunk``.

    ``among``, a set of ``_hash_set``, leaves out runs whose hashes aren't in it before they leave Python.
    """

    @F.arrow_udf("array<struct<first: int, last: int, hash: long, chunk: boolean>>")
    def anchors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            parts = []
            for piece in text_slices(column):
                runs = line_runs(piece)
                if among is not None:
                    runs = runs.where(_may_hold(among.value, runs.hashes))
                text = np.searchsorted(runs.offsets, runs.starts, "right") - 1
                top = runs.offsets[text]
                fields = [pa.array((runs.starts - top + 1).astype(np.int32)), pa.array((runs.ends - top).astype(np.int32)),
                          pa.array(runs.hashes.view(np.int64)), pa.array(runs.chunk)]
                rows = pa.StructArray.from_arrays(fields, names=["first", "last", "hash", "chunk"])
                parts.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(runs.starts, runs.offsets).astype(np.int32)), rows))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.struct(
                [("first", pa.int32()), ("last", pa.int32()), ("hash", pa.int64()), ("chunk", pa.bool_())])))

    rows = with_row_key(docs, id_col, text_col)
    return rows.select("row_id", "row_text", anchors(F.col(quoted(text_col))).alias("runs")).select("row_id", "row_text", F.inline("runs"))


def _hash_set(spark: SparkSession, hashes: DataFrame) -> Broadcast:
    """A bit set of fixed size (2 MB) that tells which hashes may be among ``hashes``."""
    place = F.shiftrightunsigned("hash", 64 - _SET_BITS)
    rows = (hashes.select(F.shiftright(place, 6).alias("at"), F.expr(
        f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - _SET_BITS}) % 64 as int))").alias("bit"))
        .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow())
    packed = np.zeros(1 << (_SET_BITS - 6), np.int64)
    packed[rows.column("at").to_numpy()] = rows.column("bits").to_numpy()
    return spark.sparkContext.broadcast(packed)


def _may_hold(packed: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Flags the ``hashes`` (unsigned) that may be in a bit set."""
    at = hashes >> np.uint64(64 - _SET_BITS)
    bits = packed[(at >> np.uint64(6)).astype(np.int64)].view(np.uint64)
    return (bits >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _in_set(hashes: Broadcast, hash_col: Column) -> Column:
    """Whether a hash may be in a set of ``_hash_set``."""

    @F.arrow_udf("boolean")
    def may_hold(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            yield pa.array(_may_hold(hashes.value, column.to_numpy(zero_copy_only=False).view(np.uint64)))

    return may_hold(hash_col)


def common_passages(text: str, kept: str, shift: int, anchors: list[int]) -> list[tuple[int, int]]:
    """First and last lines (from 1) of passages of ``text`` that stand in ``kept``, ``shift`` lines further up."""
    own, other = text.split("\n"), kept.split("\n")
    stop = min(len(own), len(other) + shift)
    spans, end = [], 0
    for at in sorted(anchors):
        first = last = at - 1
        if first < end or first >= stop or own[first] != other[first - shift]:
            continue
        while first > max(0, shift) and own[first - 1] == other[first - 1 - shift]:
            first -= 1
        while last + 1 < stop and own[last + 1] == other[last + 1 - shift]:
            last += 1
        end = last + 1
        while first and first < last and not own[first]:  # keeps what comes before and after apart
            first += 1
        words = sum(len(line.encode().split()) for line in own[first:end])  # bytes split at ASCII white space only
        if words >= (MIN_WORDS if last > first else LONG_LINE_WORDS):
            spans.append((first + 1, end))
    return spans


def _passages(*columns: str) -> Column:
    """``common_passages`` over columns of texts, shifts and anchors."""

    @F.arrow_udf("array<struct<first: int, last: int>>")
    def found(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
        for batch in batches:
            spans = [common_passages(*(value.as_py() for value in row)) for row in zip(*batch)]
            yield pa.array([[{"first": a, "last": b} for a, b in row] for row in spans], kind)

    return found(*columns)


def _place() -> Column:
    """Where an anchor stands, in the order in which places are preferred; rows without an id come last."""
    return F.struct(F.col("row_id").isNull().alias("no_id"), "row_id", "row_text", "first")


def _compared(docs: DataFrame, text_col: str, anchors: DataFrame, kept: DataFrame) -> DataFrame:
    """Passages around ``anchors`` that also stand at the anchors' first places: row_id, row_text, ``first`` and ``last`` line.

    Only texts that share an anchor move, once for each pair of different texts.
    """
    matches = materialize(
        anchors.join(kept, "hash").where(~_place().eqNullSafe(F.col("kept")))
        .select("row_id", "row_text", F.col("kept")["row_text"].alias("kept_text"),
                (F.col("first") - F.col("kept")["first"]).alias("shift"), "first"), "repeated-matches")
    match = ["row_text", "kept_text", "shift"]
    pairs = matches.groupBy(*match).agg(F.collect_set("first").alias("anchors"))
    needed = matches.select(F.explode(F.array("row_text", "kept_text")).alias("hash")).distinct()
    texts = docs.select(F.xxhash64(F.col(quoted(text_col))).alias("hash"), F.col(quoted(text_col)).alias("text"))
    texts = materialize(texts.where("text is not null").where(_in_set(_hash_set(docs.sparkSession, needed), F.col("hash")))
                        .dropDuplicates(["hash"]), "repeated-texts")
    own = texts.select(F.col("hash").alias("row_text"), F.col("text").alias("own"))
    other = texts.select(F.col("hash").alias("kept_text"), F.col("text").alias("other"))
    spans = (pairs.join(own, "row_text").join(other, "kept_text")
             .select(*match, _passages("own", "other", "shift", "anchors").alias("spans")).where("size(spans) > 0"))
    return (matches.select("row_id", *match).distinct().join(spans, match)
            .select("row_id", "row_text", F.inline("spans")))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages to remove: row_id, row_text, ``first`` and ``last`` line; they may overlap."""
    hashes = line_anchors(docs, id_col, text_col).groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    shared = materialize(line_anchors(docs, id_col, text_col, _hash_set(docs.sparkSession, hashes)), "repeated-anchors")
    # written, so that a hash with very many places is dealt anew in the joins and can be split there
    kept = materialize(shared.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.min(_place()).alias("kept")).where("n > 1")
                       .drop("n"), "repeated-places")
    by_chunk = materialize(_compared(docs, text_col, shared.where("chunk"), kept), "repeated-chunks")

    found = by_chunk.groupBy("row_id", "row_text").agg(F.collect_set(F.struct("first", "last")).alias("found"))
    windows = shared.where("not chunk").alias("w").join(
        found.alias("f"), F.expr("w.row_id <=> f.row_id and w.row_text = f.row_text"), "left").where(
        "found is null or not exists(found, s -> s.first <= w.first and w.last <= s.last)").select("w.*")
    return by_chunk.unionByName(_compared(docs, text_col, windows, kept))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        count_name: str | None = None) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text_col``; ``count_name`` adds the number of lines removed.

    Null and empty texts stay as they are, as does a document that loses all its
    lines (its text is then empty).  Rows equal in id and text are one document.
    """
    spans = F.array_sort(F.collect_set(F.struct("first", "last")))
    gone = (repeated_passages(docs, id_col, text_col).groupBy("row_id", "row_text").agg(spans.alias("spans")))
    gone = materialize(gone, "repeated-lines")
    names = {c: free_name(docs, c) for c in ("row_id", "row_text", "spans")}
    joined = docs.join(gone.hint("shuffle_hash"), same_row(docs, gone, id_col, text_col), "left")
    joined = joined.select(*[docs[quoted(c)] for c in docs.columns], gone["spans"].alias(names["spans"]))
    text, spans = F.col(quoted(text_col)), F.col(names["spans"])
    left = F.filter(F.split(text, "\n", -1),
                    lambda x, i: ~F.exists(spans, lambda s: (i + 1).between(s["first"], s["last"])))
    columns = {text_col: F.when(spans.isNull(), text).otherwise(F.array_join(left, "\n"))}
    if count_name:
        removed = F.size(F.split(text, "\n", -1)) - F.size(left)
        columns[count_name] = F.when(spans.isNull(), 0).otherwise(removed).cast("long")
    return joined.withColumns(columns).drop(names["spans"])


def line_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document without repeated passages, with the number of lines it lost."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, count_name="n_removed_lines")
