"""Corpus-wide sums for the keys of text blocks, through sorted and compressed runs.

Counting what occurs in texts (pairs of words, pairs of tokens) makes more rows than
the texts have words.  So texts are taken in blocks, each with its distinct keys in
one sorted run.  A run is dealt by radix: a hash of the key says which part it goes to.
Each part merges its runs with a heap, sums up the values of equal keys, and answers
every run with the sums of its own keys, in their order.  So blocks learn the
corpus-wide counts of what they hold, and no task ever needs the whole table.

The number of parts grows with the number of keys (see ``Radix``).
"""

from __future__ import annotations

import heapq
import math
import struct
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edrates.llm.tables import materialize
from edrates.llm.text_arrays import mix

FRAME_KEYS = 1 << 15
_MERGE_KEYS = 1 << 18
#: Keys in all runs at which a second part is added; parts grow with the square root of the keys...
KEYS_OF_ONE_PART = 20_000
#: ...but no part is meant to get more keys than this.
MOST_KEYS_A_PART = 50_000_000
_HEAD = struct.Struct("<Qii")


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Integer columns of one length, compressed; the high bytes of small numbers cost next to nothing."""
    n = len(columns[0]) if columns else 0
    planes = [c.astype("<i8", copy=False).view(np.uint8).reshape(n, 8).T for c in columns]
    return zstandard.ZstdCompressor(level=1).compress(np.concatenate(planes).tobytes() if n else b"")


def unpack(data: bytes, width: int) -> list[np.ndarray]:
    """The ``width`` columns that ``pack`` was given."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8 * width, -1)
    return [np.ascontiguousarray(planes[8 * k:8 * k + 8].T).view("<i8").ravel() for k in range(width)]


def pack_run(keys: np.ndarray, values: Sequence[np.ndarray]) -> bytes:
    """A run of ascending unsigned keys with their values, in frames that can be opened one by one."""
    out = []
    for at in range(0, len(keys), FRAME_KEYS):
        some = keys[at:at + FRAME_KEYS]
        steps = np.diff(some, prepend=some[:1]).view(np.int64)
        body = pack([steps, *[v[at:at + FRAME_KEYS] for v in values]])
        out += [_HEAD.pack(int(some[0]), len(body), len(values)), body]
    return b"".join(out)


def _frame_places(run: bytes) -> list[tuple[int, int, int, int]]:
    """First key, start, end and number of values of each frame."""
    out, at = [], 0
    while at < len(run):
        first, size, width = _HEAD.unpack_from(run, at)
        at += _HEAD.size
        out.append((first, at, at + size, width))
        at += size
    return out


def _open_frame(run: bytes, place: tuple[int, int, int, int]) -> list[np.ndarray]:
    first, start, end, width = place
    steps, *values = unpack(run[start:end], width + 1)
    return [np.cumsum(steps.view(np.uint64)) + np.uint64(first), *values]


def run_keys(run: bytes) -> np.ndarray:
    """All keys of a run."""
    return np.concatenate([np.zeros(0, np.uint64), *[_open_frame(run, p)[0] for p in _frame_places(run)]])


def merge_runs(runs: Sequence[bytes]) -> Iterator[list[np.ndarray]]:
    """Distinct keys of all runs in ascending order with summed values, some at a time.

    A heap holds the next frame of each run by its first key.  Frames are opened in
    that order; keys below the first key of all frames still closed are complete.
    """
    places = [_frame_places(run) for run in runs]
    heap = [(p[0][0], k, 0) for k, p in enumerate(places) if p]
    heapq.heapify(heap)
    opened: list[list[np.ndarray]] = []
    held, limit = 0, _MERGE_KEYS
    while heap:
        _, k, n = heapq.heappop(heap)
        opened.append(_open_frame(runs[k], places[k][n]))
        held += len(opened[-1][0])
        if n + 1 < len(places[k]):
            heapq.heappush(heap, (places[k][n + 1][0], k, n + 1))
        if heap and held < limit:
            continue
        columns = [np.concatenate(c) for c in zip(*opened)]
        order = np.argsort(columns[0], kind="stable")
        keys = columns[0][order]
        done = int(np.searchsorted(keys, np.uint64(heap[0][0]))) if heap else len(keys)
        if done:
            starts = np.flatnonzero(np.append(True, keys[1:done] != keys[:done - 1]))
            yield [keys[starts], *[np.add.reduceat(v[order[:done]], starts) for v in columns[1:]]]
        opened = [[c[order[done:]] for c in columns]]
        held = len(keys) - done
        limit = max(_MERGE_KEYS, 2 * held)


@dataclass(frozen=True)
class Radix:
    """Which of ``parts`` a key goes to: by its hash, or by range if keys are hashes of ``hash_bits`` bits already."""

    parts: int
    hash_bits: int | None = None

    @staticmethod
    def of(total_keys: int, hash_bits: int | None = None) -> "Radix":
        """Enough parts for the keys of all runs."""
        return Radix(max(math.ceil(math.sqrt(total_keys / KEYS_OF_ONE_PART)), total_keys // MOST_KEYS_A_PART, 1), hash_bits)

    def deal(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order that sorts ascending keys by part, each part's keys staying sorted, and the bounds of the parts in it."""
        top = mix(keys) >> np.uint64(32) if self.hash_bits is None else keys >> np.uint64(self.hash_bits - 32)
        part = (top * np.uint64(self.parts) >> np.uint64(32)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        return order, np.searchsorted(part[order], np.arange(self.parts + 1))


def answered(blocks: DataFrame, split: Callable[[bytes], tuple[np.ndarray, list[np.ndarray]]], radix: Radix,
             extra: Callable[[list[np.ndarray]], list[np.ndarray]] | None = None, turns: int = 1) -> DataFrame:
    """Corpus-wide sums for each block's run: block, answers (part, values), as a written table.

    ``blocks`` has the columns ``block`` (long) and one with what ``split`` turns into
    ascending distinct keys and their values.  Answers hold the summed values and a last
    column with 1 where this run is the first to have the key; ``in_key_order`` puts
    them together.  ``extra`` may derive from a part's totals two integer columns, which
    come as rows of a null block.

    The parts take ``turns``: only one turn's runs lie on disk at a time, and ``split`` is
    called once more for each further turn.
    """
    def deal(batches: Iterator[pa.RecordBatch], turn: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch.column(0), batch.column(1)):
                keys, values = split(data.as_py())
                order, bounds = radix.deal(keys)
                full = np.flatnonzero(np.diff(bounds))
                full = full[full % turns == turn]
                runs = [pack_run(keys[o], [v[o] for v in values]) for o in
                        (order[bounds[p]:bounds[p + 1]] for p in full)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full.astype(np.int32)), pa.array([block.as_py()] * len(full), pa.int64()),
                     pa.array(runs, pa.large_binary()).cast(pa.binary())], names=["part", "block", "run"])

    def count(group: pa.Table) -> pa.Table:
        group = group.sort_by("block")
        runs = group.column("run").to_pylist()
        merged = list(merge_runs(runs))
        totals = [np.concatenate(c) for c in zip(*merged)]
        new = np.ones(len(totals[0]), np.int64)
        answers = []
        for run in runs:
            at = np.searchsorted(totals[0], run_keys(run))
            answers.append(pack([*[v[at] for v in totals[1:]], new[at]]))
            new[at] = 0
        part, block = group.column("part").to_pylist(), group.column("block").to_pylist()
        if extra:
            part, block, answers = [*part, part[0]], [*block, None], [*answers, pack(extra(totals))]
        return pa.table({"part": pa.array(part, pa.int32()), "block": pa.array(block, pa.int64()),
                         "answer": pa.array(answers, pa.binary())})

    answers = []
    for turn in range(turns):
        runs = blocks.mapInArrow(partial(deal, turn=turn), "part int, block long, run binary")
        answers.append(materialize(runs.groupBy("part").applyInArrow(count, "part int, block long, answer binary"), "block-answers"))
    return reduce(DataFrame.unionAll, answers)


def with_answers(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    """``blocks`` with the list of its answers; a block without keys gets an empty one."""
    found = answers.where("block is not null").groupBy("block").agg(F.collect_list(F.struct("part", "answer")).alias("answers"))
    none = F.array().cast("array<struct<part: int, answer: binary>>")
    return blocks.join(found, "block", "left").withColumn("answers", F.coalesce("answers", none))


def in_key_order(keys: np.ndarray, answers: Sequence[dict], radix: Radix, width: int) -> list[np.ndarray]:
    """The answers' columns for a block's ascending keys."""
    order, _ = radix.deal(keys)
    out = [np.zeros(len(keys), np.int64) for _ in range(width)]
    opened = [unpack(a["answer"], width) for a in sorted(answers, key=lambda a: a["part"])]
    for column, found in zip(out, zip(*opened)):
        column[order] = np.concatenate(found)
    return out
