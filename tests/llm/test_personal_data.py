"""Personal data against the plain patterns; every address and number here is made up for the test."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from edrates.llm.personal_data import KINDS, find_personal_data, iban_valid, luhn_valid, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: list[int]) -> bool:
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, str, int]]:
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 10 <= len(digits) <= 15):
                found.append((m.start(), kind, m.end()))
    return sorted(found, key=lambda f: (f[0], KINDS.index(f[1])))


def base_spans(text: str) -> list[tuple[int, str, int]]:
    return [(f.start, KINDS[f.kind], f.end) for f in find_personal_data(text) if f.base]


@pytest.mark.parametrize("text", [
    "", "@", "a@b", "a@b.c.d@e.fr_x@y.z", "a@b@c.de", "1.2.3.4.5.6.7.8.9", "001.2.3.256 0255.1.1.1.", "1.2.3",
    "4111 1111-1111 1111 4111111111111111", "4111111111111111", "+1 (743) 555-3824) +1", "+44 20 7946 0958 12 99999999",
    "é€😀 me.and+you%x@mail-1.example.com. 10.0.0.1"])
def test_plain_forms(text):
    assert base_spans(text) == plain_spans(text)


def test_random_texts():
    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choice(["1", "2", "4", "0", "42", " ", "-", ".", "@", "+", "(", "a", "b", "é", "_", "\n"])
                       for _ in range(rng.randint(0, 40)))
        assert base_spans(text) == plain_spans(text), text


def test_added_spans():
    kinds = lambda text: [(KINDS[f.kind], text[f.start:f.end]) for f in find_personal_data(text)]
    assert kinds("Pay to GB82 WEST 1234 5698 7654 32 today") == [("iban", "GB82 WEST 1234 5698 7654 32")]
    assert kinds("Pay to GB83 WEST 1234 5698 7654 32 today") == []
    assert kinds("4111111111111111 4111111111111111") == [("card", "4111111111111111")] * 2
    assert kinds("call me on 0131 496 0000 tonight") == [("phone", "0131 496 0000")]
    assert kinds("part 0131 496 0000 of the list") == []
    scores = [find_personal_data(t)[0].score for t in ("host 10.0.0.1", "so 10.0.0.1", "version 10.0.0.1")]
    assert scores == sorted(scores, reverse=True) and len(set(scores)) == 3


def test_checksums():
    assert luhn_valid("4111111111111111") and not luhn_valid("4111111111111112")
    assert iban_valid("DE89370400440532013000") and not iban_valid("DE88370400440532013000")


def test_long_runs_take_linear_time():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "1." * 500_000, "+1" * 500_000, "a@b" * 500_000):
        assert not [f for f in find_personal_data(text) if f.base and f.kind == 0]


def test_column(spark):
    text = "é me@example.com 10.0.0.1"
    rows = [(1, text, 5), (1, text, 5), (None, None, 6), (2, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    got = docs.select("doc_id", personal_data(F.col("text")).alias("p")).select("doc_id", "p.n_email", "p.n_ip", "p.spans")
    found = (1, 1, 1, "email:2:16,ip:17:25")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([found, found, (None, 0, 0, ""), (2, 0, 0, "")], key=repr)
    assert docs.limit(0).select(personal_data(F.col("text"))).collect() == []
