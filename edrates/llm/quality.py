"""Quality rules for documents: text statistics and limits of word perplexity per language.

The language model is a modified Kneser-Ney bigram model over hashed words, counted
over all texts.  It grows with the corpus and lives in sorted arrays of hashes, dealt
over tasks by hash (see ``block_counts``): each block of texts asks for the counts of the
word pairs and words that it holds, and scores its texts with them.  A text is
judged by all others: its own occurrences are taken out of every count.

Two measures come of it.  ``log_perplexity`` judges each word after the word before it,
``word_choice`` by itself, by the number of different words that it follows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from edrates.llm.block_counts import Radix, answered, in_key_order, pack, unpack, with_answers
from edrates.llm.tables import free_name, materialize, materialize_in_buckets, quoted, read_table
from edrates.llm.text_arrays import (SPACE_BYTES, TextSlice, find_words, mix, repeated, span_hashes,
                                     sums_by_text, text_of, text_slices, window_hashes)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Quartile distances between a language's middle half and the limits of its band.
BAND_WIDTH = 4.0
#: Least distance of a limit from the middle half, in nats per word.
BAND_LEAST = 0.25
#: Bytes of text whose word pairs are counted together before they leave a task.
BLOCK_BYTES = 1 << 23
#: Pairs of words in texts that are scored together.
PAIRS_SCORED = 1 << 18
#: Bits of a hash: at 10**11 different pairs, one in 3,000 shares its counts with another.
_HASH_BITS = 48
_SHORT = np.uint64(64 - _HASH_BITS)
_SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])


def _statistics(piece: TextSlice) -> dict[str, np.ndarray]:
    words = find_words(piece, ~SPACE_BYTES)
    hashes = span_hashes(piece.data, words.starts, words.ends)
    n_words = np.diff(words.offsets)

    points = (piece.data & 0xC0) != 0x80
    points &= ~SPACE_BYTES[piece.data]

    at, windows = window_hashes(hashes, words.offsets, 3)
    twice = at[repeated(windows, text_of(words.offsets)[at], keep_first=True)]
    covered = np.zeros(len(hashes), bool)
    for k in range(3):
        covered[twice + k] = True

    breaks = np.flatnonzero(piece.data == 0x0A)
    starts = np.sort(np.concatenate([piece.bounds[:-1][n_words > 0], breaks + 1]))
    starts = starts[np.append(starts[1:] != starts[:-1], True)[:len(starts)] & (starts < len(piece.data))]
    starts = starts[piece.data[starts] != 0x0A]
    stops = np.sort(np.concatenate([breaks, piece.bounds[1:]]))
    stops = stops[np.searchsorted(stops, starts, "right")]
    full = np.searchsorted(words.starts, stops) > np.searchsorted(words.starts, starts)
    starts, stops = starts[full], stops[full]
    own = np.searchsorted(piece.bounds, starts, "right") - 1
    again = repeated(span_hashes(piece.data, starts, stops), own, keep_first=False)
    return {
        "n_words": n_words,
        "word_chars": sums_by_text(points, piece.bounds),
        "n_symbols": np.diff(np.searchsorted(np.flatnonzero(_SYMBOLS[piece.data]), piece.bounds)),
        "n_dup_lines": np.bincount(own[again], minlength=piece.size),
        "n_repeat_words": sums_by_text(covered, words.offsets),
    }


@dataclass(frozen=True)
class Discounts:
    """What the model takes from counts of one, two and three or more, and from the least counts of words by themselves."""

    pairs: tuple[float, float, float]
    words: float
    n_pairs: int
    n_words: int

    @staticmethod
    def of(pairs: dict[int, int], words: dict[int, int]) -> "Discounts":
        """From the number of pairs (words) with each count from 1 to 4; key 0 has all."""
        n = [pairs.get(k, 0) for k in range(5)]
        share = n[1] / (n[1] + 2 * n[2]) if n[1] else 0.5
        off = [min(max(k - (k + 1) * share * n[k + 1] / n[k], 0.1), k) if n[k] and n[k + 1] else k / 2 for k in (1, 2, 3)]
        once, twice = words.get(1, 0), words.get(2, 0)
        return Discounts(tuple(off), once / (once + 2 * twice) if once else 0.5, n[0], words.get(0, 0))


def _blocks(docs: DataFrame) -> DataFrame:
    """Texts of ``docs`` (key, lang, text) as places in a block's list of words: block, n_pairs, n_words, keys, words, places."""

    def block(keys: list[np.ndarray], hashes: list[np.ndarray], sizes: list[np.ndarray]) -> pa.RecordBatch:
        words, places, times = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        order = np.argsort(-times, kind="stable")  # frequent words get small numbers, which take less room
        rank = np.zeros(len(words), np.int64)
        rank[order] = np.arange(len(words))
        words, places = words[order], rank[places]
        lengths = np.concatenate(sizes)
        columns = [[int.from_bytes(os.urandom(7))], [max(len(places) - len(lengths), 0)], [len(words)],
                   [pack([np.concatenate(keys), lengths])], [pack([words.view(np.int64)])], [pack([places])]]
        types = [pa.int64()] * 3 + [pa.binary()] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          names=["block", "n_pairs", "n_words", "texts", "words", "places"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, hashes, sizes, held = [], [], [], 0
        for batch in batches:
            own = batch.column(0).to_numpy()
            langs = next(text_slices(batch.column(1).cast(pa.large_string()).fill_null("\0"), 1 << 60), None)
            if langs is None:
                continue
            salts = span_hashes(langs.data, langs.bounds[:-1], langs.bounds[1:])
            for piece in text_slices(batch.column(2)):
                words = find_words(piece, ~SPACE_BYTES)
                of_text = salts[piece.first + text_of(words.offsets)]
                hashes.append(mix(span_hashes(piece.data, words.starts, words.ends, fold_case=True) + of_text) >> _SHORT)
                keys.append(own[piece.first:piece.first + piece.size])
                sizes.append(np.diff(words.offsets))
                held += len(piece.data)
                if held >= BLOCK_BYTES:
                    yield block(keys, hashes, sizes)
                    keys, hashes, sizes, held = [], [], [], 0
        if keys:
            yield block(keys, hashes, sizes)

    return materialize_in_buckets(docs.select("key", "lang", "text").mapInArrow(
        blocks, "block long, n_pairs long, n_words long, texts binary, words binary, places binary"), "word-blocks", "block")


class _Pairs:
    """Word pairs of a block: which words they are, where they stand, and each distinct one's hash in ascending order."""

    def __init__(self, texts: bytes, words: bytes, places: bytes):
        # places and numbers of words are kept in 32 bits and given up early: a block has millions of them
        self.keys, self.lengths = unpack(texts, 2)
        by_rank = unpack(words, 1)[0].view(np.uint64)
        self.words, place = np.unique(by_rank, return_inverse=True)
        at = place.astype(np.int32)[unpack(places, 1)[0]]
        ends = np.cumsum(self.lengths)
        inner = np.ones(len(at), bool)
        inner[ends[self.lengths > 0] - 1] = False
        self.text = np.repeat(np.arange(len(self.lengths), dtype=np.int32), self.lengths)[inner]
        both = at[inner].astype(np.int64) * (len(self.words) + 1)
        both += at[1:][inner[:-1]]
        del at, inner
        pairs, pair = np.unique(both, return_inverse=True)
        del both
        pair = pair.astype(np.int32)
        left, right = (side.astype(np.int32) for side in np.divmod(pairs, len(self.words) + 1))
        del pairs
        hashes = mix(self.words[left] * np.uint64(0x9E3779B97F4A7C15) + self.words[right]) >> _SHORT
        self.hashes, of_hash = np.unique(hashes, return_inverse=True)  # pairs that share a hash are one pair
        self.pair = of_hash.astype(np.int32)[pair]
        self.left, self.right = np.zeros((2, len(self.hashes)), np.int32)
        self.left[of_hash], self.right[of_hash] = left, right
        self.times = np.bincount(self.pair, minlength=len(self.hashes))


def _word_sums(block: _Pairs, counts: np.ndarray, new: np.ndarray) -> list[np.ndarray]:
    """Per word of a block: its followers' occurrences, its new followers seen once, twice and more, its new predecessors."""
    size = len(block.words)
    followers = [np.bincount(block.left[(new > 0) & seen], minlength=size) for seen in (counts == 1, counts == 2, counts > 2)]
    return [np.bincount(block.left, block.times, size).astype(np.int64), *followers,
            np.bincount(block.right[new > 0], minlength=size)]


def _surprises(block: _Pairs, counts: np.ndarray, words: list[np.ndarray], model: Discounts) -> np.ndarray:
    """Mean negative log probabilities of each text's words after the word before and by themselves; NaN without pairs."""
    found, first = [np.zeros((2, 0))], 0
    starts = np.searchsorted(block.text, np.arange(len(block.lengths) + 1))
    while first < len(block.lengths):  # some texts at a time
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + PAIRS_SCORED, "right")) - 1)
        some = slice(starts[first], starts[last])
        found.append(_surprises_of(block.text[some] - first, block.pair[some], last - first, block, counts, words, model))
        first = last
    return np.hstack(found)


def _surprises_of(texts: np.ndarray, pairs: np.ndarray, size: int, block: _Pairs, counts: np.ndarray, words: list[np.ndarray],
                  model: Discounts) -> np.ndarray:
    """``_surprises`` of ``size`` texts of a block, whose occurrences of pairs are ``pairs`` in ``texts``."""
    held, own = np.unique(texts * np.int64(max(len(counts), 1)) + pairs, return_counts=True)
    text, pair = held // max(len(counts), 1), held % max(len(counts), 1)
    left, right = block.left[pair], block.right[pair]
    before, after = counts[pair], counts[pair] - own  # in all texts, in all but this one

    def in_text(word: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Sum of ``value`` over the text's pairs with the same word."""
        _, group = np.unique(text * (len(block.words) + 1) + word, return_inverse=True)
        return np.bincount(group, value, len(held))[group]

    off = np.array([0.0, *model.pairs])
    total, once, twice, more, preceded = (w[k] for w, k in zip(words, (left, left, left, left, right)))
    spare = once * off[1] + twice * off[2] + more * off[3]
    spare = spare + in_text(left, off[np.minimum(after, 3)] - off[np.minimum(before, 3)])
    total = total - in_text(left, own)
    gone = after == 0
    preceded = preceded - in_text(right, gone)
    kinds = np.maximum(model.n_pairs - np.bincount(text, gone, size)[text], 1)
    alone = (np.maximum(preceded - model.words, 0) + model.words * model.n_words / (model.n_words + 1)) / kinds
    seen = (np.maximum(after - off[np.minimum(after, 3)], 0) + spare * alone) / np.maximum(total, 1)
    logs = -np.log(np.stack([np.where(total > 0, seen, alone), alone]))
    n = np.bincount(text, own, size)
    with np.errstate(invalid="ignore"):
        return np.stack([np.bincount(text, own * p, size) / n for p in logs])


def _counted(answers: DataFrame) -> dict[int, int]:
    """Number of keys with each small count, summed over the parts (five rows)."""

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in unpack(data.as_py(), 2)], names=["k", "n"])

    rows = answers.where("block is null").select("answer").mapInArrow(opened, "k long, n long")
    return {r["k"]: r["n"] for r in rows.groupBy("k").agg(F.sum("n").alias("n")).collect()}


def _small_counts(values: np.ndarray) -> list[np.ndarray]:
    found = np.bincount(np.minimum(values, 5), minlength=6)
    return [np.arange(5), np.concatenate([[found[1:].sum()], found[1:5]])]


def word_perplexity(docs: DataFrame) -> DataFrame:
    """How each text of ``docs`` (key, lang, text) reads to a model of all others: key, log_perplexity, word_choice.

    Both are in nats per word, and null for texts of fewer than two words.
    """
    blocks = _blocks(docs)
    n_pairs, n_words = blocks.agg(F.sum("n_pairs"), F.sum("n_words")).first()
    n_pairs, n_words = n_pairs or 0, n_words or 0
    content = F.struct("texts", "words", "places")
    pair_radix, word_radix = Radix.of(n_pairs, _HASH_BITS), Radix.of(n_words, _HASH_BITS)

    def pairs_of(row: dict) -> tuple[np.ndarray, list[np.ndarray]]:
        block = _Pairs(**row)
        return block.hashes, [block.times]

    pair_answers = answered(blocks.select("block", content), pairs_of, pair_radix, lambda t: _small_counts(t[1]), turns=2)

    def known(some: str = "true") -> DataFrame:
        return with_answers(blocks.where(some), pair_answers.where(some)).withColumnRenamed("answers", "pair_answers")

    def words_of(row: dict) -> tuple[np.ndarray, list[np.ndarray]]:
        found = row.pop("pair_answers")
        block = _Pairs(**row)
        return block.words, _word_sums(block, *in_key_order(block.hashes, found, pair_radix, 2))

    word_answers = answered(known().select("block", F.struct("texts", "words", "places", "pair_answers")), words_of, word_radix,
                            lambda t: _small_counts(t[5]), turns=2)
    pairs, words = _counted(pair_answers), _counted(word_answers)
    model = Discounts.of(pairs, words)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.column(0):
                row = row.as_py()
                of_pairs, of_words = row.pop("pair_answers"), row.pop("answers")
                block = _Pairs(**row)
                counts, _ = in_key_order(block.hashes, of_pairs, pair_radix, 2)
                *sums, _ = in_key_order(block.words, of_words, word_radix, 6)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block.keys), *[pa.array(c, from_pandas=True) for c in _surprises(block, counts, sums, model)]],
                    names=["key", "log_perplexity", "word_choice"])

    def scores(some: str) -> DataFrame:
        told = with_answers(known(some), word_answers.where(some)).select(F.struct("texts", "words", "places", "pair_answers", "answers"))
        return materialize(told.mapInArrow(scored, "key long, log_perplexity double, word_choice double"), "word-perplexity")

    # half of the blocks at a time, so that no more of the answers are copied to them on disk
    return scores("block % 2 = 0").unionAll(scores("block % 2 = 1"))


_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@F.arrow_udf(StructType([StructField(m, LongType()) for m in _MEASURES]))
def _measured(text: pa.Array) -> pa.Array:
    parts = [list(_statistics(piece).values()) for piece in text_slices(text)]
    columns = [np.concatenate(c) for c in zip(*parts)] or [np.zeros(0)] * len(_MEASURES)
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=list(_MEASURES))


def judge(docs: DataFrame, name: str = "quality", carry: list[str] | None = None,
          band_width: float = BAND_WIDTH, band_least: float = BAND_LEAST) -> DataFrame:
    """Rows of ``docs`` (with ``text`` and ``lang``) and a struct with statistics and verdict of each.

    ``carry`` names the columns that the result keeps, all by default; the struct takes
    the place of a column of its name.

    ``base_failed``: fewer than 50 words, or over half of the words in repeated
    three-word windows.  ``kept``: not failed, and both measures of perplexity lie in the
    band of the document's language, which reaches ``band_width`` quartile distances
    beyond the middle half of the language's documents.  Only ``word_choice`` has a lower
    limit: a text of which there are copies is easily foreseen, but not worse for it.
    A null or empty text has no words and fails; a null language is a language of its own.
    """
    carried = [c for c in (docs.columns if carry is None else carry) if c.lower() != name.lower()]
    values = F.struct(*[F.col(quoted(c)).alias(f"c{k}") for k, c in enumerate(carried)]) if carried else F.lit(None)
    plain = [F.col(quoted(f.name)) for f in docs.schema if f.dataType.typeName() not in ("map", "variant")]
    rows = docs.select(F.xxhash64(*plain).alias("key"), "lang", "text", values.alias("carried"))
    reads = materialize(word_perplexity(rows).groupBy("key").agg(  # rows that share a key are equal, and so are their values
        F.first("log_perplexity").alias("log_perplexity"), F.first("word_choice").alias("word_choice")), "perplexity")
    scored = rows.select("key", "lang", "carried", _measured("text").alias("m")).join(reads, "key", "left")
    m = F.col("m")
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
    scored = materialize(scored.select("lang", "carried", m.withField("base_failed", failed).withField(
        "log_perplexity", F.col("log_perplexity")).withField("word_choice", F.col("word_choice")).alias("m")), "quality")

    def limits(q: str) -> tuple:
        low, high = F.col(q)[0], F.col(q)[1]
        reach = F.greatest((high - low) * band_width, F.lit(band_least))
        return low - reach, high + reach

    bands = scored.where(~m["base_failed"]).groupBy(F.col("lang").alias("band_lang")).agg(
        *[F.percentile_approx(m[c], [0.25, 0.75], 1000).alias(c) for c in ("log_perplexity", "word_choice")])
    bands = materialize(bands.select("band_lang", limits("log_perplexity")[1].alias("highest"),
                                     limits("word_choice")[0].alias("choice_low"), limits("word_choice")[1].alias("choice_high")),
                        "quality-bands")
    inside = (m["log_perplexity"] <= F.col("highest")) & m["word_choice"].between(F.col("choice_low"), F.col("choice_high"))
    verdict = m.withField("kept", ~m["base_failed"] & F.coalesce(inside, F.lit(False)))
    for limit in ("highest", "choice_low", "choice_high"):
        verdict = verdict.withField(limit, F.col(limit))
    return (scored.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
            .select(*[F.col("carried")[f"c{k}"].alias(c) for k, c in enumerate(carried)], verdict.alias(name)))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, columns unchanged."""
    name = free_name(docs, "_quality")
    return judge(docs, name).where(F.col(name)["kept"]).select(*[F.col(quoted(c)) for c in docs.columns])


def quality_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics, perplexity and verdict of every document."""
    judged = judge(read_table(spark, root, "documents"), "quality", carry=["doc_id", "lang"])
    q = F.col("quality")
    return judged.select("doc_id", *[q[m].alias(m) for m in _MEASURES], q["base_failed"].alias("base_failed"),
                         q["kept"].alias("kept"), "lang", *[F.exp(q[c]).alias(n) for c, n in (
                             ("log_perplexity", "perplexity"), ("highest", "highest"), ("word_choice", "word_perplexity"),
                             ("choice_low", "word_lowest"), ("choice_high", "word_highest"))])
