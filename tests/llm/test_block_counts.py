"""Sums over sorted runs against plain counting, and what a block takes to be scored by them."""

from __future__ import annotations

import tracemalloc
from collections import Counter

import numpy as np
import pytest

from edrates.llm import block_counts, quality


def made_run(rng: np.random.Generator, size: int) -> tuple[np.ndarray, np.ndarray]:
    keys = np.unique(rng.integers(0, 1 << 40, size).astype(np.uint64) * np.uint64(1 << 23))
    return keys, rng.integers(-5, 1 << 40, len(keys))


def test_merge(monkeypatch):
    monkeypatch.setattr(block_counts, "FRAME_KEYS", 7)
    monkeypatch.setattr(block_counts, "_MERGE_KEYS", 20)
    rng = np.random.default_rng(1)
    runs = [made_run(rng, n) for n in (0, 1, 5, 300, 1000, 40)]
    runs += [runs[3], runs[4]]
    expected = Counter()
    for keys, values in runs:
        for k, v in zip(keys.tolist(), values.tolist()):
            expected[k] += v
    packed = [block_counts.pack_run(k, [v]) for k, v in runs]
    assert all((block_counts.run_keys(p) == k).all() for p, (k, _) in zip(packed, runs))
    merged = [np.concatenate(c) for c in zip(*block_counts.merge_runs(packed))]
    assert list(zip(*(c.tolist() for c in merged))) == sorted(expected.items())
    assert list(block_counts.merge_runs([])) == []


@pytest.mark.parametrize("hash_bits", [None, 63])
def test_answers(spark, hash_bits):
    rng = np.random.default_rng(2)
    runs = [made_run(rng, 400) for _ in range(5)]
    runs.append(runs[0])
    data = [(i, block_counts.pack([k.view(np.int64), v])) for i, (k, v) in enumerate(runs)] + [(9, block_counts.pack([]))]
    blocks = spark.createDataFrame(data, "block long, data binary")

    def split(packed: bytes):
        keys, values = block_counts.unpack(packed, 2)
        return keys.view(np.uint64), [values]

    radix = block_counts.Radix.of(10 ** 6, hash_bits)
    answers = block_counts.answered(blocks, split, radix)
    rows = {r.block: r for r in block_counts.with_answers(blocks, answers).collect()}
    sums, firsts = Counter(), Counter()
    for keys, values in runs:
        for k, v in zip(keys.tolist(), values.tolist()):
            sums[k] += v
    for i, (keys, _) in enumerate(runs):
        found, first = block_counts.in_key_order(keys, [a.asDict() for a in rows[i].answers], radix, 2)
        assert found.tolist() == [sums[k] for k in keys.tolist()]
        for k in keys[first > 0].tolist():
            firsts[k] += 1
    assert rows[9].answers == [] and set(firsts) == set(sums) and set(firsts.values()) == {1}


def test_turns_change_no_answer(spark):
    rng = np.random.default_rng(3)
    data = [(i, block_counts.pack([k.view(np.int64), v])) for i, (k, v) in enumerate(made_run(rng, 300) for _ in range(4))]
    blocks = spark.createDataFrame(data, "block long, data binary")

    def split(packed: bytes):
        keys, values = block_counts.unpack(packed, 2)
        return keys.view(np.uint64), [values]

    at_once, in_turns = (block_counts.answered(blocks, split, block_counts.Radix(7), lambda t: [t[1][:1], t[1][:1]], turns=n).collect()
                         for n in (1, 3))
    assert len(at_once) == 7 * 5 and sorted(at_once, key=repr) == sorted(in_turns, key=repr)


def test_texts_of_a_block_are_scored_some_at_a_time():
    rng, texts, each = np.random.default_rng(1), 5_000, 200
    words = np.unique(rng.integers(0, 1 << 48, 50_000))
    places = np.minimum(rng.zipf(1.3, texts * each), len(words)) - 1
    block = quality._Pairs(*(block_counts.pack(c) for c in ([np.arange(texts), np.full(texts, each)], [words], [places])))
    sums = quality._word_sums(block, block.times, np.ones(len(block.times), np.int64))
    model = quality.Discounts((0.5, 0.8, 1.0), 0.5, len(block.hashes), len(words))
    tracemalloc.start()
    try:
        held = tracemalloc.get_traced_memory()[0]
        scores = quality._surprises(block, block.times, sums, model)
        peak = tracemalloc.get_traced_memory()[1] - held
    finally:
        tracemalloc.stop()
    assert scores.shape == (2, texts) and np.isfinite(scores).all()
    assert peak < 60 * texts * each
