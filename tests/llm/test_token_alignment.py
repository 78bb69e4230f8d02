"""Token links against a pass over tokens one by one, with the public libraries' own encoders."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from edrates.llm.token_alignment import align_tokenizers, byte_level_encoder, piece_encoder

TEXTS = ["Hello world", "Hello  world\n\tnaïve café 東京 😀", "", None, " ", "<|endoftext|> <s></s><unk>", "a▁b", "x" * 3000,
         "Hello world", "the end of the world", "1234567 it's\r\n  ", "\x00\x01"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def spans(ids: list[int], tokens: list[bytes]) -> list[tuple[int, int, int]]:
    ends = [0]
    for i in ids:
        ends.append(ends[-1] + len(tokens[i]))
    return list(zip(ids, ends, ends[1:]))


def expected(texts: list[str | None], files: tuple[str, str]) -> list[tuple]:
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    tokens = [make(open(f, "rb").read()).tokens for make, f in zip((byte_level_encoder, piece_encoder), files)]
    found, counts = [], Counter()
    for text in texts:
        ids = [first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)] if text else [[], []]
        if any(b"".join(t[i] for i in own) != b" " + (text or "").encode() for own, t in zip(ids, tokens)):
            found.append(([], [], [], ""))
            continue
        a, b = (spans(own, t) for own, t in zip(ids, tokens))
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        cuts = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = ["|".join(",".join(str(s[0]) for s in side if start < s[2] <= end) for side in (a, b))
                  for start, end in zip([0, *cuts], cuts)]
        found.append((a, b, links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
        counts.update(set(links))
    best = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    cut = lambda a, b: len({x[2] for x in a} & {y[2] for y in b})
    return [(i, len(a), len(b), cut(a, b), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links), h)
            for i, (a, b, links, h) in enumerate(found)]


def test_alignment(spark, files):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, links int")
    for table, size in ((docs.coalesce(1), 1 << 20), (docs.repartition(3), 20)):  # one block, and about one for each text
        found = sorted(map(tuple, align_tokenizers(table, *files, block_bytes=size).collect()))
        assert found == expected(TEXTS, files)
    assert align_tokenizers(docs.limit(0), *files).count() == 0
