"""Secrets in texts, also under layers of encoding.

A worklist starts with the text itself.  Every layer is scanned, then searched for
percent escapes, character escapes, base64 and compressed data; what they hold goes
on the list as a new layer, unless the same place has given the same text before.  A
finding in a layer is reported at the place in the original text that it was decoded from.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edrates.llm.tables import read_table

KINDS = ("assign", "access", "hex")
MIN_VALUE = 12
_ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                     re.I | re.A)
_ASSIGN_HINTS = ("passw", "secret", "token", "api")
#: Runs that access keys, hexadecimal keys and base64 data lie in.
_RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+|&#(?:[0-9]{1,7}|[xX][0-9A-Fa-f]{1,6});")
#: First bytes of compressed data and what opens it.
_OPENERS: tuple[tuple[bytes, Callable], ...] = (
    (b"\x1f\x8b", lambda: zlib.decompressobj(31)), (b"\x78\x01", zlib.decompressobj),
    (b"\x78\x9c", zlib.decompressobj), (b"\x78\xda", zlib.decompressobj),
    (b"BZh", bz2.BZ2Decompressor), (b"\xfd7zXZ", lzma.LZMADecompressor))
_SIGN = re.compile("[/_-]")
#: Bytes of text, long enough for a secret's value.
_READABLE = re.compile(rb"(?:[\t\n\r\x20-\x7e]|[\xc2-\xf4][\x80-\xbf]{1,3}){12,}")
_PIECE_BYTES = 1 << 20
_OVERLAP = 4096

Span = tuple[int, int, int]


def scan(text: str) -> list[Span]:
    """Findings in one layer: start, number of the kind, end."""
    found = []
    low = text.lower()
    if any(hint in low for hint in _ASSIGN_HINTS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    for run in _RUN.finditer(text):
        for kind, pattern in ((1, _ACCESS), (2, _HEX)):
            found += [(m.start(), kind, m.end()) for m in pattern.finditer(text, run.start(), run.end())]
    return found


def _from_percent(escape: str) -> str:
    return bytes.fromhex(escape.replace("%", "")).decode("utf-8", "replace")


def _from_escape(escape: str) -> str:
    if escape[0] == "&":
        code = int(escape[3:-1], 16) if escape[2] in "xX" else int(escape[2:-1])
        return chr(code) if code < 0x110000 else "�"
    if escape[1] == "x":
        return bytes.fromhex(escape.replace("\\x", "")).decode("utf-8", "replace")
    return bytes.fromhex(escape.replace("\\u", "")).decode("utf-16-be", "replace")


def _unescaped(line: str, pattern: re.Pattern, decode: Callable[[str], str]) -> tuple[str, list[tuple[int, int]]]:
    """The decoded line, and for each of its characters the place it comes from."""
    parts, places, at = [], [], 0
    for escape in pattern.finditer(line):
        plain = decode(escape[0])
        parts += [line[at:escape.start()], plain]
        places += [(i, i + 1) for i in range(at, escape.start())] + [escape.span()] * len(plain)
        at = escape.end()
    parts.append(line[at:])
    places += [(i, i + 1) for i in range(at, len(line))]
    return "".join(parts), places


def _opened(data: bytes) -> Iterator[bytes]:
    """Decompressed data in overlapping pieces, so that its size does not matter; the data itself if it isn't compressed."""
    opener = next((make for head, make in _OPENERS if data.startswith(head)), None)
    if not opener:
        yield data
        return
    stream, tail = opener(), b""
    try:
        piece = stream.decompress(data, _PIECE_BYTES)
        while piece:
            yield tail + piece
            tail = piece[-_OVERLAP:]
            rest = getattr(stream, "unconsumed_tail", b"")
            piece = b"" if stream.eof else stream.decompress(rest, _PIECE_BYTES)
    except (zlib.error, OSError, EOFError, lzma.LZMAError):
        return  # not compressed data after all, or cut off


def _base64_bytes(run: str) -> bytes:
    run = run.replace("-", "+").replace("_", "/")
    return base64.b64decode(run[:len(run) - (len(run) % 4 == 1)] + "=" * (-len(run) % 4 % 3))


def _is_packed(data: bytes) -> bool:
    return data.startswith(tuple(head for head, _ in _OPENERS))


def _from_base64(run: str) -> Iterator[tuple[str, int, int]]:
    """Texts that a base64 run holds, and where in the run; none if it decodes to anything but text or compressed data.

    ``/``, ``-`` and ``_`` are base64 signs, but may also stand before the data, as in a web
    address.  So if the whole run holds nothing, data may begin after any of them.  Beginnings that
    are a multiple of four signs apart share one decoding, so the work grows with the run's length only.
    """
    data = _base64_bytes(run)
    packed, whole = _is_packed(data), False
    for piece in _opened(data):
        text = piece.decode("utf-8", "ignore" if packed else "replace")
        if packed or text and all(c.isprintable() or c in "\t\n\r" for c in text) and "�" not in text:
            whole = True
            yield text, 0, len(run)
    starts = [] if whole else [m.end() for m in _SIGN.finditer(run)]
    for shift in range(4):
        own = [(start - shift) // 4 * 3 for start in starts if start % 4 == shift]
        if not own:
            continue
        data = _base64_bytes(run[shift:])
        for at in own:
            if _is_packed(data[at:at + 6]):
                for piece in _opened(data[at:]):
                    yield piece.decode("utf-8", "ignore"), shift + at // 3 * 4, len(run)
        for readable in _READABLE.finditer(data):
            k = bisect_left(own, readable.start())
            if k < len(own) and own[k] + MIN_VALUE <= readable.end():
                yield (data[own[k]:readable.end()].decode("utf-8", "ignore"), shift + own[k] // 3 * 4,
                       min(len(run), shift - (-readable.end() * 4 // 3)))


def _layers(text: str) -> Iterator[tuple[str, Callable[[int, int], tuple[int, int]]]]:
    """Texts encoded in ``text``, each with a map from its spans to spans of ``text``."""
    for pattern, decode, hint in ((_PERCENT, _from_percent, "%"), (_ESCAPE, _from_escape, "\\"), (_ESCAPE, _from_escape, "&#")):
        if hint not in text:
            continue
        end = 0
        for escape in pattern.finditer(text):
            if escape.start() < end:
                continue
            start = text.rfind("\n", 0, escape.start()) + 1
            end = text.find("\n", escape.end())
            end = len(text) if end < 0 else end
            plain, places = _unescaped(text[start:end], pattern, decode)
            yield plain, lambda a, b, places=places, start=start: (start + places[a][0], start + places[b - 1][1])
    for run in _RUN.finditer(text):
        for plain, start, end in _from_base64(run[0]):
            yield plain, lambda a, b, span=(run.start() + start, run.start() + end): span


def find_secrets(text: str | None) -> tuple[list[Span], list[Span]]:
    """Findings in the plain text, and those of all layers, each in order."""
    text = text or ""
    base = sorted(scan(text))
    found, seen = set(base), {(hash(text), (0, len(text)))}
    work = [(text, lambda a, b: (a, b))]
    while work:
        layer, outer = work.pop()
        for plain, place in _layers(layer):
            where = lambda a, b, place=place, outer=outer: outer(*place(a, b))
            if not plain or (known := (hash(plain), where(0, len(plain)))) in seen:
                continue
            seen.add(known)
            for start, kind, end in scan(plain):
                start, end = where(start, end)
                found.add((start, kind, end))
            work.append((plain, where))
    return base, sorted(found)


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def secret_spans(text: Column) -> Column:
    """Struct of ``n_assign``, ``n_access``, ``n_hex``, ``base`` and ``spans`` of a text; null is an empty text."""

    @F.arrow_udf("struct<n_assign: long, n_access: long, n_hex: long, base: string, spans: string>")
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            rows = []
            for value in column:
                base, found = find_secrets(value.as_py())
                counts = [sum(kind == k for _, kind, _ in base) for k in range(3)]
                rows.append((*counts, _listed(base), _listed(found)))
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["n_assign", "n_access", "n_hex", "base", "spans"])

    return spans(text)


def secret_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Secrets found in every document, as counts and spans."""
    found = read_table(spark, root, "documents").select("doc_id", secret_spans(F.col("text")).alias("s"))
    return found.select("doc_id", "s.n_assign", "s.n_access", "s.n_hex", F.sha2("s.base", 256).alias("base_sha256"), "s.spans")
