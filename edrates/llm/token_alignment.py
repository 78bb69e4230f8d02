"""How the tokens of two tokenizers match in the same texts.

Both tokenizers cut the same bytes, so tokens that share bytes are linked, and where
tokens of both end at the same byte, a group of matching tokens ends.  How many
documents hold a pair of ids linked tells lasting matches from chance ones.

Pairs are counted by external runs (see ``block_counts``): texts are encoded in
blocks, whose pairs, with the number of documents that hold them, are dealt by radix
into compressed runs; a heap merge counts each pair.  Keys are ordered by the first
tokenizer's ids, so its best counts come off the merge in order, while the counts
stream back to the blocks that the pairs came from.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edrates.llm.block_counts import Radix, answered, in_key_order, pack, unpack, with_answers
from edrates.llm.tables import materialize, quoted, read_table

#: Bytes of text whose pairs are counted together before they leave a task.
BLOCK_BYTES = 1 << 23
#: What the byte-level pre-tokenizer splits texts into.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass
class Encoder:
    """Token ids of a text that starts with a space, and the bytes of each id."""

    encode: Callable[[str], list[int]]
    tokens: list[bytes]


def _byte_alphabet() -> dict[str, int]:
    """Characters that stand for bytes in byte-level vocabularies: printable ones for themselves, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def byte_level_encoder(file: bytes) -> Encoder:
    """Byte-level BPE from a tokenizer's JSON file, without its special tokens."""
    spec, alphabet = json.loads(file), _byte_alphabet()
    special = {t["id"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(alphabet[c] for c in token): n for token, n in spec["model"]["vocab"].items() if n not in special}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, n in ranks.items():
        tokens[n] = token
    coder = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    return Encoder(lambda text: coder.encode_ordinary(" " + text), tokens)


def piece_encoder(file: bytes) -> Encoder:
    """BPE with byte fallback from a SentencePiece model, which adds the first space itself."""
    model = sentencepiece.SentencePieceProcessor(model_proto=file)
    tokens = [bytes([int(piece[3:5], 16)]) if model.is_byte(n) else piece.replace("▁", " ").encode()
              for n, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]
    return Encoder(lambda text: model.encode(text, num_threads=1), tokens)


def _encoded(texts: list[str | None], encoder: Encoder) -> list[np.ndarray]:
    """Ids of each text, none if they don't give back a space and the text."""
    out = []
    for text in texts:
        ids = encoder.encode(text) if text else []
        if b"".join(map(encoder.tokens.__getitem__, ids)) != b" " + (text or "").encode():
            ids = []
        out.append(np.array(ids, np.int64))
    return out


def _group_texts(sides: list[np.ndarray], groups: list[np.ndarray], starts: list[np.ndarray], names: list[list[bytes]]) -> list[str]:
    """Hash of ``a1,a2|b1;a3|b2,b3`` for each text, '' for texts without tokens."""
    (a, b), (group_a, group_b) = sides, groups
    n_groups = int(group_a[-1]) + 1 if len(group_a) else 0
    size_a, size_b = (np.bincount(g, minlength=n_groups) for g in groups)
    before_a, before_b = np.cumsum(size_a), np.cumsum(size_b) - size_b
    width = max(map(len, names)) // 2
    last_a = np.append(group_a[1:] != group_a[:-1], True)[:len(a)]
    last_b = np.append(group_b[1:] != group_b[:-1], True)[:len(b)]
    order = np.zeros(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + before_b[group_a]] = a + last_a * width
    order[np.arange(len(b)) + before_a[group_b]] = b + (2 + last_b) * width
    table = [*names[0], *names[1]]
    bounds = starts[0] + starts[1]
    return [hashlib.sha256(b"".join(map(table.__getitem__, order[s:e].tolist()))[:-1]).hexdigest() if e > s else ""
            for s, e in zip(bounds[:-1], bounds[1:])]


def _align(texts: list[str | None], encoders: list[Encoder], names: list[list[bytes]]) -> tuple[dict, np.ndarray, tuple]:
    """Columns for each text, the block's pairs with document counts, and which text has which pair how often."""
    both = [_encoded(texts, e) for e in encoders]
    whole = [len(a) > 0 and len(b) > 0 for a, b in zip(*both)]
    sides, starts, ends = [], [], []
    for ids, encoder in zip(both, encoders):
        ids = [i if ok else i[:0] for i, ok in zip(ids, whole)]
        starts.append(np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int64))
        sides.append(np.concatenate([np.zeros(0, np.int64), *ids]))
        sizes = np.fromiter(map(len, encoder.tokens), np.int64)
        ends.append(np.cumsum(sizes[sides[-1]]))
    cuts = np.sort(np.concatenate(ends), kind="stable")
    both_end = cuts[1:][cuts[1:] == cuts[:-1]]
    cuts = cuts[np.append(True, cuts[1:] != cuts[:-1])[:len(cuts)]]
    groups = [np.searchsorted(both_end, e) for e in ends]
    at = [np.searchsorted(e, cuts) for e in ends]  # tokens of each side that the bytes before a cut belong to
    text = np.searchsorted(starts[0], at[0], "right") - 1
    group_text = np.searchsorted(starts[0], np.searchsorted(ends[0], both_end), "right") - 1
    pairs, pair = np.unique(sides[0][at[0]] << 32 | sides[1][at[1]], return_inverse=True)
    held, times = np.unique(text * max(len(pairs), 1) + pair, return_counts=True)
    text_held, pair_held = held // max(len(pairs), 1), held % max(len(pairs), 1)
    columns = {"n_a": np.diff(starts[0]), "n_b": np.diff(starts[1]), "n_groups": np.bincount(group_text, minlength=len(texts)),
               "n_links": np.bincount(text, minlength=len(texts)), "groups_sha256": _group_texts(sides, groups, starts, names)}
    docs = np.bincount(pair_held, minlength=len(pairs))
    return columns, np.stack([pairs, docs]), (text_held, pair_held, times)


_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text",
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Links between the tokens of a byte-level BPE (A) and a piece BPE with byte fallback (B) in each text.

    Returns ``row_id`` (the row's id), ``n_a``, ``n_b``, ``n_groups``, ``n_links``; ``n_best``:
    links whose pair is in as many documents as any pair of its A id; ``count_sum``: sum of
    these document counts over the links; ``groups_sha256``: hash of the groups' ids.
    Texts that are null, empty or that a tokenizer can't give back exactly have no tokens:
    all zero, and an empty hash.  Repeated rows count as documents of their own.
    """
    files = [open(path, "rb").read() for path in (byte_level_file, piece_file)]
    shared = docs.sparkSession.sparkContext.broadcast(files)
    texts = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).cast("string").alias("text"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = [byte_level_encoder(shared.value[0]), piece_encoder(shared.value[1])]
        names = []
        width = max(len(e.tokens) for e in encoders)
        for marks in ((b",", b"|"), (b",", b";")):
            names.append([b"%d%s" % (n, mark) for mark in marks for n in range(width)])
        ids, held, size = [], [], 0

        def block() -> pa.RecordBatch:
            columns, pairs, links = _align(held, encoders, names)
            rows = pa.StructArray.from_arrays(
                [pa.concat_arrays(ids), *[pa.array(columns[c].astype(np.int64)) for c in _COUNTS],
                 pa.array(columns["groups_sha256"], pa.string())], names=["id", *_COUNTS, "groups_sha256"])
            number = int.from_bytes(os.urandom(7))
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([pairs.shape[1]]), pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
                 pa.array([pack(list(pairs))], pa.binary()), pa.array([pack(links)], pa.binary())],
                names=["block", "n_pairs", "rows", "pairs", "links"])

        for batch in batches:
            column, first = batch.column(1), 0
            for row, text in enumerate(column):
                held.append(text.as_py())
                size += len(held[-1] or "")
                if size >= block_bytes:
                    ids.append(batch.column(0)[first:row + 1])
                    yield block()
                    ids, held, size, first = [], [], 0, row + 1
            if first < len(column):
                ids.append(batch.column(0)[first:])
        if held:
            yield block()

    id_type = texts.schema["id"].dataType.simpleString()
    row = f"struct<id: {id_type}, {', '.join(f'{c}: bigint' for c in _COUNTS)}, groups_sha256: string>"
    table = materialize(texts.mapInArrow(blocks, f"block long, n_pairs long, rows array<{row}>, pairs binary, links binary"),
                        "token-links")
    total = table.agg(F.sum("n_pairs")).first()[0] or 0
    radix = Radix.of(total)

    def pairs_of(data: bytes) -> tuple[np.ndarray, list[np.ndarray]]:
        pairs, n = unpack(data, 2)
        return pairs.view(np.uint64), [n]

    def best(totals: list[np.ndarray]) -> list[np.ndarray]:
        a = (totals[0] >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.append(True, a[1:] != a[:-1]))
        return [a[starts], np.maximum.reduceat(totals[1], starts)]

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in unpack(data.as_py(), 2)], names=["a", "n"])

    answers = answered(table.select("block", "pairs"), pairs_of, radix, best)
    highest = (answers.where("block is null").select("answer").mapInArrow(opened, "a long, n long")
               .groupBy("a").agg(F.max("n").alias("n")).toArrow())  # one row for each id of A at most
    most = np.zeros(1 << 20, np.int64)
    most[highest.column("a").to_numpy()] = highest.column("n").to_numpy()
    best_counts = docs.sparkSession.sparkContext.broadcast(most)

    @F.arrow_udf("array<struct<n_best: bigint, count_sum: bigint>>")
    def scores(rows: pa.Array, pairs: pa.Array, links: pa.Array, answers: pa.Array) -> pa.Array:
        offsets, sums = [0], [np.zeros((2, 0), np.int64)]
        for size, data, linked, answer in zip(rows, pairs, links, answers):
            keys, _ = pairs_of(data.as_py())
            docs_with, _ = in_key_order(keys, answer.as_py(), radix, 2)
            text, pair, times = unpack(linked.as_py(), 3)
            is_best = docs_with == best_counts.value[(keys >> np.uint64(32)).astype(np.int64)]
            found = np.zeros((2, size.as_py()), np.int64)
            np.add.at(found[0], text, times * is_best[pair])
            np.add.at(found[1], text, times * docs_with[pair])
            offsets.append(offsets[-1] + size.as_py())
            sums.append(found)
        n_best, count_sum = np.concatenate(sums, axis=1)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(n_best), pa.array(count_sum)], names=["n_best", "count_sum"]))

    scored = with_answers(table, answers).select(
        F.explode(F.arrays_zip("rows", scores(F.size("rows"), "pairs", "links", "answers").alias("scores"))).alias("r"))
    r = F.col("r")
    rows, found = r["rows"], r["scores"]
    return scored.select(rows["id"].alias("row_id"), *[rows[c].alias(c) for c in _COUNTS], found["n_best"].alias("n_best"),
                         found["count_sum"].alias("count_sum"), rows["groups_sha256"].alias("groups_sha256"))


def token_alignment_job(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Links between the tokens of both tokenizers in every document; their folder defaults to ``TOKENIZER_DIR``."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    found = align_tokenizers(read_table(spark, root, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    return found.withColumnRenamed("row_id", "doc_id")
