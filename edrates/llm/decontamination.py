"""Documents that hold passages of benchmark items, by a prefix-filtered join.

A passage is a window of ten consecutive words of an item (all its words, if it
has fewer).  Containment needs every word of the window, so the rarest one is
enough to look for: only where a document has it, at a place that leaves room for
the whole window, is the window there considered.  What remains is joined with the
benchmark on the words themselves.

Tasks test words and windows against bit sets of fixed size, filled from the
whole benchmark.  A larger benchmark makes them less selective, never wrong.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from edrates.llm.tables import materialize, quoted, read_table, same_row
from edrates.llm.text_arrays import ALNUM_BYTES, LOWER, find_words, mix, span_hashes, text_slices

WINDOW_WORDS = 10
_SET_BITS = 24
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _place(hashes: np.ndarray) -> np.ndarray:
    """Position of a hash in a bit set."""
    return (hashes >> np.uint64(64 - _SET_BITS)).astype(np.int64)


def _window_hash(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    total = np.full(len(starts), length, np.uint64)
    for k in range(length):
        total = total * _STEP + hashes[starts + k]
    return mix(total)


@F.arrow_udf(ArrayType(LongType()))
def _places(text: pa.Array) -> pa.Array:
    """Bit-set positions of each word of a text, then of the window of all its words."""
    values, sizes = [np.zeros(0, np.int64)], []
    for piece in text_slices(text):
        words = find_words(piece, ALNUM_BYTES)
        hashes = span_hashes(piece.data, words.starts, words.ends, fold_case=True)
        for start, end in zip(words.offsets[:-1], words.offsets[1:]):
            whole = _window_hash(hashes[start:end], np.zeros(1, np.int64), int(end - start))
            values += [_place(hashes[start:end]), _place(whole)]
            sizes.append(end - start + 1)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)),
                                    pa.array(np.concatenate(values)))


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Windows of all items: item_id, words (joined by a space), size."""
    lower = F.translate("text", _UPPER, _LOWER)
    words = F.regexp_extract_all(lower, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (window_words - 1), F.lit(1)))
    return (benchmark.select(F.col("item_id").cast("string").alias("item_id"), words.alias("w"))
            .where("size(w) > 0").withColumn("start", F.explode(starts))
            .select("item_id", F.slice("w", F.col("start"), window_words).alias("w"))
            .select("item_id", F.array_join("w", " ").alias("words"), F.size("w").alias("size")).distinct())


def _bit_set(places: DataFrame) -> np.ndarray:
    """Flags of the positions in a long column; at most 2**18 rows reach the driver."""
    place = F.col(places.columns[0])
    rows = places.select(F.shiftright(place, 6).alias("at"), F.expr(f"shiftleft(1L, cast({places.columns[0]} % 64 as int))").alias("bit"))
    found = rows.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    packed = np.zeros(1 << (_SET_BITS - 6), np.int64)
    packed[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return np.unpackbits(packed.view(np.uint8), bitorder="little").view(bool)


def _word_counts(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """How often the words at the ``wanted`` positions occur in all documents: place, n."""
    wanted = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.flatnonzero(np.unpackbits(wanted.value))
        index = np.zeros(1 << _SET_BITS, np.int32)
        index[places] = np.arange(1, len(places) + 1)
        total = np.zeros(len(places) + 1, np.int64)
        for batch in batches:
            for piece in text_slices(batch.column(0)):
                words = find_words(piece, ALNUM_BYTES)
                hashes = span_hashes(piece.data, words.starts, words.ends, fold_case=True)
                found = index[_place(hashes)]
                total += np.bincount(found[found > 0], minlength=len(total))
        seen = np.flatnonzero(total[1:])
        yield pa.RecordBatch.from_arrays([pa.array(places[seen]), pa.array(total[1:][seen])], names=["place", "n"])

    return docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))


def _candidates(text: Column, session: SparkSession, rare: np.ndarray, windows: np.ndarray,
                shapes: list[tuple[int, int]]) -> Column:
    """Word count of a text and its windows that may belong to the benchmark."""
    sets = session.sparkContext.broadcast((np.packbits(rare), np.packbits(windows)))

    @F.arrow_udf("struct<n_words: long, found: array<struct<start: int, size: int, words: string>>>")
    def candidates(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rare_set, window_set = (np.unpackbits(s).view(bool) for s in sets.value)
        for column in batches:
            counts, per_text, starts, sizes, texts = [], [], [], [], []
            for piece in text_slices(column):
                words = find_words(piece, ALNUM_BYTES)
                hashes = span_hashes(piece.data, words.starts, words.ends, fold_case=True)
                hit = np.flatnonzero(rare_set[_place(hashes)])
                own = np.searchsorted(words.offsets, hit, "right") - 1
                keys = [np.zeros(0, np.int64)]
                for size, offset in shapes:
                    start = hit - offset
                    start = start[(start >= words.offsets[own]) & (start + size <= words.offsets[own + 1])]
                    start = start[window_set[_place(_window_hash(hashes, start, size))]]
                    keys.append(start * 64 + size)
                keys = np.sort(np.concatenate(keys))
                keys = keys[np.append(True, keys[1:] != keys[:-1])[:len(keys)]]
                start, size = keys // 64, keys % 64
                own = np.searchsorted(words.offsets, start, "right") - 1
                counts.append(np.diff(words.offsets))
                per_text.append(np.bincount(own, minlength=piece.size))
                starts.append(start - words.offsets[own])
                sizes.append(size)
                lower = LOWER[piece.data].tobytes() if len(start) else b""
                for s, n in zip(start.tolist(), size.tolist()):
                    texts.append(b" ".join([lower[a:b] for a, b in zip(words.starts[s:s + n].tolist(),
                                                                       words.ends[s:s + n].tolist())]).decode())
            none = [np.zeros(0, np.int64)]
            found = pa.StructArray.from_arrays(
                [pa.array(np.concatenate(starts or none).astype(np.int32)),
                 pa.array(np.concatenate(sizes or none).astype(np.int32)), pa.array(texts, pa.string())],
                names=["start", "size", "words"])
            offsets = np.concatenate([[0], np.cumsum(np.concatenate(per_text or none))]).astype(np.int32)
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(counts or none)), pa.ListArray.from_arrays(pa.array(offsets), found)],
                names=["n_words", "found"])

    return candidates(text)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            window_words: int = WINDOW_WORDS) -> DataFrame:
    """For every row of ``docs`` how much of it comes from ``benchmark`` (item_id, text).

    Columns: ``row_id`` (the row's id), ``row_text`` (hash of its text), ``n_words``,
    ``n_hit`` (words inside any benchmark window), ``items`` (ids of the items whose
    windows occur, sorted).  Null texts have no words; items without words are
    never found; items with equal ids count as one, and a null id is not listed.
    ``window_words`` is at most 63.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(quoted(id_col)).alias("row_id"), F.col(quoted(text_col)).alias("text"))
    windows = benchmark_windows(benchmark, window_words)
    distinct = materialize(windows.select("words", "size").distinct().withColumn("places", _places("words")),
                           "benchmark-windows")
    words = distinct.select("words", "size", F.posexplode("places").alias("offset", "place"))
    tokens = words.where("offset < size")
    counts = materialize(_word_counts(texts, _bit_set(tokens.select("place"))), "word-counts")
    rarest = materialize(
        tokens.join(counts, "place", "left").groupBy("words", "size")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "place")).alias("r"))
        .where("r.n > 0").select("words", "size", "r.offset", "r.place"), "rarest-words")
    shapes = [(r[0], r[1]) for r in rarest.select("size", "offset").distinct().collect()]
    whole = words.where("offset = size").select("place")
    found = _candidates(F.col("text"), spark, _bit_set(rarest.select("place")), _bit_set(whole), shapes)
    base = materialize(texts.select(F.monotonically_increasing_id().alias("row"), "row_id",
                                    F.xxhash64("text").alias("row_text"), found.alias("f"))
                       .select("row", "row_id", "row_text", "f.n_words", "f.found"), "passage-candidates")

    seen = materialize(base.where("size(found) > 0").select("row", F.inline("found"))
                       .join(rarest.select("words"), "words"), "benchmark-passages")
    end = F.col("start") + F.col("size")
    covered = seen.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", end.alias("end")))).alias("spans"))
    covered = covered.select("row", F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(F.greatest(a["end"], s["end"]).alias("end"),
                              (a["n"] + F.greatest(s["end"] - F.greatest(a["end"], s["start"]), F.lit(0))).alias("n")),
        lambda a: a["n"]).alias("n_hit"))
    items = (seen.select("row", "words").distinct().join(windows.select("words", "item_id"), "words")
             .groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("items")))
    return (base.drop("found").join(covered, "row", "left").join(items, "row", "left")
            .select("row_id", "row_text", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage."""
    found = find_benchmark_passages(docs, benchmark, id_col, text_col)
    gone = materialize(found.where("n_hit > 0").select("row_id", "row_text").distinct(), "contaminated")
    return docs.join(gone.hint("shuffle_hash"), same_row(docs, gone, id_col, text_col), "left_anti")


def benchmark_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Words and items of the benchmark found in every document."""
    found = find_benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(F.col("row_id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
