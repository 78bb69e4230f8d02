"""Language of a text by prediction by partial matching (PPM).

Each language has a byte model with contexts of up to three bytes.  A byte costs
the logarithm of its share in the longest context that has seen it, plus an
escape for each longer context that has not (method C, without exclusion).
The models are frozen before use, so a text's cost under a language is its exact
code length, and the language with the shortest code is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edrates.llm.tables import materialize, read_table
from edrates.llm.text_arrays import LOWER, TextSlice, text_slices

CONTEXT_BYTES = 3
#: About so many bytes of text train each language: a bounded sample over all its labelled documents.
SAMPLE_BYTES = 2_000_000
UNKNOWN = "und"
_FREE = np.iinfo(np.uint64).max


def _grams(piece: TextSlice) -> np.ndarray:
    """The last four bytes at each byte of texts that begin with three spaces, texts joined."""
    data = LOWER[piece.data].astype(np.uint64)
    gram = np.zeros(len(data) - CONTEXT_BYTES if len(data) > CONTEXT_BYTES else 0, np.uint64)
    for k in range(CONTEXT_BYTES + 1):
        gram = gram << np.uint64(8) | data[k:k + len(gram)]
    whole = np.ones(len(data), bool)
    for k in range(1, CONTEXT_BYTES + 1):
        whole[piece.bounds[1:] - k] = False
    return gram[whole[:len(gram)]]


def _padded(text: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(" " * CONTEXT_BYTES, pc.fill_null(text, ""), "")


class _Lookup:
    """Row numbers of 64-bit keys, in a hash table with open addressing."""

    def __init__(self, keys: np.ndarray) -> None:
        self.bits = max(8, int(4 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, _FREE, np.uint64)
        self.rows = np.full(1 << self.bits, -1, np.int32)
        todo, at = np.arange(len(keys)), self._slot(keys)
        while len(todo):
            free = self.keys[at] == _FREE
            self.keys[at[free]] = keys[todo[free]]
            self.rows[at[free]] = todo[free]
            out = self.keys[at] != keys[todo]
            todo, at = todo[out], self._next(at[out])

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _next(self, at: np.ndarray) -> np.ndarray:
        return at + 1 & (1 << self.bits) - 1

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row of each key, -1 for unknown ones."""
        at = self._slot(keys)
        there = self.keys[at]
        rows = self.rows[at]
        todo = np.flatnonzero((there != keys) & (there != _FREE))
        rows[todo] = -1
        at = at[todo]
        while len(todo):
            at = self._next(at)
            there = self.keys[at]
            same = there == keys[todo]
            rows[todo[same]] = self.rows[at[same]]
            more = ~same & (there != _FREE)
            todo, at = todo[more], at[more]
        return rows


@dataclass
class PpmModels:
    """Costs in nats, a column per language; entry k of the lists is for contexts of k bytes."""

    languages: list[str]
    grams: list[np.ndarray]
    costs: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]


def _totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys with the sum of their counts and the number of their rows."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts, np.diff(np.append(first, len(keys)))


def build_models(languages: list[str], language: np.ndarray, gram: np.ndarray, count: np.ndarray) -> PpmModels:
    """Frozen models from the counts of four-byte grams of each language (by its number)."""
    models = PpmModels(languages, [], [], [], [])
    shape = len(languages)
    for k in range(CONTEXT_BYTES + 1):
        keep = np.uint64((1 << 8 * (k + 1)) - 1)
        own = [_totals(gram[language == l] & keep, count[language == l])[:2] for l in range(shape)]
        grams = np.unique(np.concatenate([g for g, _ in own]))
        contexts = np.unique(grams >> np.uint64(8))
        escapes = np.zeros((len(contexts), shape), np.float32)
        if k:
            lower = models.costs[-1][np.searchsorted(models.grams[-1], grams & np.uint64((1 << 8 * k) - 1))]
        else:
            lower = np.full((len(grams), shape), np.log(256), np.float32)
        hits = np.full((len(grams), shape), np.nan, np.float32)
        for l, (g, c) in enumerate(own):
            context, total, distinct = _totals(g >> np.uint64(8), c)
            escapes[np.searchsorted(contexts, context), l] = np.log((total + distinct) / distinct)
            at = np.searchsorted(context, g >> np.uint64(8))
            hits[np.searchsorted(grams, g), l] = np.log((total + distinct)[at] / c)
        missed = escapes[np.searchsorted(contexts, grams >> np.uint64(8))] + lower
        models.grams.append(grams)
        models.costs.append(np.where(np.isnan(hits), missed, hits))
        models.contexts.append(contexts)
        models.escapes.append(escapes)
    return models


def train(labelled: DataFrame, sample_bytes: int = SAMPLE_BYTES) -> PpmModels:
    """Models from ``labelled`` (key, text, lang without nulls), from about ``sample_bytes`` per language."""
    size = F.octet_length("text")
    shares = materialize(labelled.groupBy("lang").agg((F.lit(float(sample_bytes)) / F.greatest(F.sum(size), F.lit(1)))
                                                      .alias("share")), "sample-shares")
    draw = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = labelled.join(shares, "lang").where(draw < F.col("share")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for lang in dict.fromkeys(langs):
                text = batch.column(1).filter(pa.array([x == lang for x in langs]))
                for piece in text_slices(_padded(text)):
                    gram = _grams(piece)
                    key, n, _ = _totals(gram, np.ones(len(gram), np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(key), pa.string()), pa.array(key.astype(np.int64)), pa.array(n)],
                        names=["lang", "gram", "n"])

    found = (sample.mapInArrow(count, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(pc.unique(found.column("lang")).to_pylist())
    if not languages:
        return PpmModels([], [], [], [], [])
    number = pc.index_in(found.column("lang"), pa.array(languages, pa.string())).to_numpy()
    return build_models(languages, number, found.column("gram").to_numpy().astype(np.uint64), found.column("n").to_numpy())


def text_costs(text: pa.Array, models: PpmModels, tables: list[tuple[_Lookup, _Lookup]]) -> np.ndarray:
    """Code length of each text under each language."""

    def cost(gram: np.ndarray, k: int) -> np.ndarray:
        if k < 0:
            return np.full((len(gram), len(models.languages)), np.log(256), np.float32)
        row = tables[k][0].find(gram)
        out = models.costs[k][row]
        new = np.flatnonzero(row < 0)
        if len(new):
            context = tables[k][1].find(gram[new] >> np.uint64(8))
            escape = np.where(context[:, None] >= 0, models.escapes[k][context], 0)
            out[new] = escape + cost(gram[new] & np.uint64((1 << 8 * k) - 1), k - 1)
        return out

    total = np.zeros((len(text), len(models.languages)))
    for piece in text_slices(_padded(text), 1 << 19):
        lengths = np.diff(piece.bounds) - CONTEXT_BYTES
        filled = np.flatnonzero(lengths)
        if len(filled):
            heads = (np.cumsum(lengths) - lengths)[filled]
            total[piece.first + filled] = np.add.reduceat(cost(_grams(piece), CONTEXT_BYTES), heads, axis=0)
    return total


def predict(text: Column, spark: SparkSession, models: PpmModels) -> Column:
    """Struct of ``lang`` and ``score``, the language's probability among those learned.

    ``und`` with score 0 for null texts, texts without a letter, and if no language was learned.
    """
    shared = spark.sparkContext.broadcast(models)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        tables = [(_Lookup(g), _Lookup(c)) for g, c in zip(known.grams, known.contexts)]
        for column in batches:
            costs = text_costs(column, known, tables)
            best = costs.argmin(axis=1)
            score = 1 / np.exp(costs.min(axis=1, keepdims=True) - costs).sum(axis=1)
            names = pa.array(known.languages, pa.string()).take(pa.array(best))
            yield pa.StructArray.from_arrays([names, pa.array(score)], names=["lang", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not models.languages:
        return unknown
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predicted(text)).otherwise(unknown)


def document_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from training."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labelled = docs.where(~held_out & F.col("lang").isNotNull() & F.col("text").isNotNull())
    models = train(labelled.select(F.col("doc_id").alias("key"), "text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), predict(F.col("text"), spark, models).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")
