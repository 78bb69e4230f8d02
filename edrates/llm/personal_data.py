"""Personal data in texts: e-mail and network addresses, payment cards, phone numbers, bank accounts.

Patterns propose spans and checksums confirm them: the Luhn sum of card numbers and
the mod-97 remainder of international bank account numbers.  Words close by move a
span's score up or down.  Spans in one of the plain written forms (``BASE_KINDS``) are
always reported; weaker forms, such as a phone number without its country code, only
if their score reaches a threshold.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edrates.llm.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban")
#: Characters before and after a span in which its context words are looked for.
CONTEXT_CHARS = 40
#: Least score of a span that isn't in a plain written form.
MIN_SCORE = 0.6

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_LONG_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9]){11,}+")
_PLUS_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?0[0-9]{1,4}\)?(?:[ .-]?[0-9]{2,4}){2,4}+(?![0-9])")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])")

#: Score of a span by itself, and the words that raise or lower it.
_OWN_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.7, "iban": 0.9, "local phone": 0.4, "short card": 0.5,
              "card in a row": 0.7}
_FOR = {
    "email": re.compile(r"\b(?:e-?mail|contact|write|correo|courriel)\b", re.I),
    "ip": re.compile(r"\b(?:ip|address|host|server|login|client)\b", re.I),
    "card": re.compile(r"\b(?:card|credit|debit|visa|mastercard|payment|karte|tarjeta|carte)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|telephone|call|mobile|fax|telefon|teléfono|téléphone)\b", re.I),
    "iban": re.compile(r"\b(?:iban|account|bank|konto|cuenta|compte)\b", re.I),
}
_AGAINST = re.compile(r"\b(?:version|release|isbn|issn|order|invoice|section|example|sample)\b", re.I)
_RAISED, _LOWERED = 0.25, 0.2


class Finding(NamedTuple):
    """A span of code points, its kind's number in ``KINDS``, its score, and whether it has a plain written form."""

    start: int
    kind: int
    end: int
    score: float
    base: bool


def luhn_valid(digits: str) -> bool:
    """Whether the last digit completes the Luhn sum."""
    doubled = digits[-2::-2].translate(str.maketrans("0123456789", "0246813579"))
    return (sum(map(int, digits[-1::-2])) + sum(map(int, doubled))) % 10 == 0


def iban_valid(account: str) -> bool:
    """Whether the remainder by 97 confirms a bank account number without blanks."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their @ so that long runs without one cost nothing more."""
    last = 0
    for domain in _DOMAIN.finditer(text):
        start = at = domain.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            last = domain.end()
            yield start, last


def _proposals(text: str) -> Iterator[tuple[str, int, int, str, bool]]:
    """Kind, span, reason for its own score, and whether it is a plain form."""
    for start, end in _emails(text):
        yield "email", start, end, "email", True
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span(), "ip", True
    for m in _LONG_NUMBER.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn_valid(digits):
            yield "card", *m.span(), "card", True
        elif len(digits) in (12, 13) and luhn_valid(digits):
            yield "card", *m.span(), "short card", False
        elif len(digits) > 19:  # several numbers in a row
            for part in re.finditer("[0-9]+", m[0]):
                if 14 <= len(part[0]) <= 19 and luhn_valid(part[0]):
                    yield "card", m.start() + part.start(), m.start() + part.end(), "card in a row", False
    for m in _PLUS_PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            yield "phone", *m.span(), "phone", True
    for m in _LOCAL_PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 12:
            yield "phone", *m.span(), "local phone", False
    for m in _IBAN.finditer(text):
        if iban_valid(m[0].replace(" ", "")):
            yield "iban", *m.span(), "iban", False


def find_personal_data(text: str | None, min_score: float = MIN_SCORE) -> list[Finding]:
    """Findings in a text in order of place; null and empty texts have none."""
    found = []
    for kind, start, end, reason, base in _proposals(text or ""):
        around = f"{text[max(0, start - CONTEXT_CHARS):start]}\n{text[end:end + CONTEXT_CHARS]}"
        score = _OWN_SCORE[reason]
        if _FOR[kind].search(around):
            score += _RAISED
        if _AGAINST.search(around):
            score -= _LOWERED
        if base or score >= min_score:
            found.append(Finding(start, KINDS.index(kind), end, round(min(score, 1.0), 2), base))
    return sorted(found)


def _listed(found: list[Finding]) -> str:
    return ",".join(f"{KINDS[f.kind]}:{f.start}:{f.end}" for f in found)


def personal_data(text: Column) -> Column:
    """Struct of the number of plain findings by kind, ``base`` and ``spans`` (lists of spans) and ``scores``."""
    counts = [f"n_{kind}" for kind in BASE_KINDS]

    @F.arrow_udf(f"struct<{', '.join(f'{c}: long' for c in counts)}, base: string, spans: string, scores: array<double>>")
    def findings(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            rows = []
            for value in column:
                found = find_personal_data(value.as_py())
                base = [f for f in found if f.base]
                rows.append((*[sum(f.kind == k for f in base) for k in range(len(counts))],
                             _listed(base), _listed(found), [f.score for f in found]))
            types = [*[pa.int64()] * len(counts), pa.string(), pa.string(), pa.list_(pa.float64())]
            columns = list(zip(*rows)) or [()] * len(types)
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=[*counts, "base", "spans", "scores"])

    return findings(text)


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in every document, as counts, spans and scores."""
    found = read_table(spark, root, "documents").select("doc_id", personal_data(F.col("text")).alias("p"))
    return found.select("doc_id", *[f"p.n_{kind}" for kind in BASE_KINDS], F.sha2("p.base", 256).alias("base_sha256"),
                        "p.spans", "p.scores")
