"""Words and word windows of whole texts as NumPy arrays.

An Arrow string column keeps all its texts in one byte buffer.  The functions
here find words, hash them and compare windows of them over that buffer at once,
in slices of a bounded number of bytes (a longer text is a slice of its own), so
memory does not depend on how many rows a batch has.

Hashes are 64-bit polynomials over the bytes.  With prefix sums ``S`` of
``value[b_i] * P**i`` the hash of bytes ``s..e`` is ``(S[e] - S[s]) * P**-s``,
all modulo 2**64, where the odd ``P`` has an inverse.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_P = 0x9E3779B97F4A7C15
_P_INVERSE = pow(_P, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256).astype(np.uint64)
_ALL = np.arange(256)

#: Bytes that separate words: space and the control characters tab to carriage return.
SPACE_BYTES = (_ALL == 0x20) | ((_ALL >= 0x09) & (_ALL <= 0x0D))
#: Bytes of letters, digits and anything beyond ASCII.
ALNUM_BYTES = ((_ALL >= 0x30) & (_ALL <= 0x39)) | ((_ALL >= 0x41) & (_ALL <= 0x5A)) | (
    (_ALL >= 0x61) & (_ALL <= 0x7A)) | (_ALL >= 0x80)
_UPPER = (_ALL >= 0x41) & (_ALL <= 0x5A)
LOWER = np.where(_UPPER, _ALL + 32, _ALL).astype(np.uint8)


@dataclass
class TextSlice:
    """Texts ``first`` to ``first + len(bounds) - 1`` of a column: text k is ``data[bounds[k]:bounds[k + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def size(self) -> int:
        return len(self.bounds) - 1


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The column's texts in order, nulls as empty texts."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, values = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + slice_bytes, "right")) - 1)
        yield TextSlice(row, data[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row])
        row = stop


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_P, _P_INVERSE):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                fold_case: bool = False) -> np.ndarray:
    """Hash of each byte span; ``fold_case`` takes A-Z as a-z."""
    size = 1 << max(19, int(len(data) + 1).bit_length())
    powers, inverses = _powers(size)
    values = _BYTE_VALUES[LOWER] if fold_case else _BYTE_VALUES
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rolling hash of each run ``starts..ends`` of neighbouring items, from the items' hashes."""
    powers, inverses = _powers(1 << max(19, int(len(hashes) + 1).bit_length()))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum((hashes | np.uint64(1)) * powers[:len(hashes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


@dataclass
class Words:
    """Byte spans of the words of a slice; text k has words ``offsets[k]`` to ``offsets[k + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def find_words(piece: TextSlice, word_bytes: np.ndarray) -> Words:
    """Maximal runs of ``word_bytes`` (a flag per byte value) that lie in one text."""
    inside = word_bytes[piece.data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = piece.bounds[:-1] < piece.bounds[1:]
    heads, tails = piece.bounds[:-1][filled], piece.bounds[1:][filled] - 1
    first[heads] = inside[heads]
    last[tails] = inside[tails]
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last) + 1, np.searchsorted(starts, piece.bounds))


def window_hashes(hashes: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First positions and hashes of all windows of ``length`` words that lie in one text."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(_P) + hashes[k:k + n]
    whole = np.ones(len(hashes) + length, bool)
    for k in range(1, length):
        whole[np.maximum(offsets[1:] - k, -1)] = False
    at = np.flatnonzero(whole[:n])
    return at, mix(total[at])


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring offsets, 0 for an empty text."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def text_of(offsets: np.ndarray) -> np.ndarray:
    """Index of the text each word belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def repeated(hashes: np.ndarray, text: np.ndarray, keep_first: bool) -> np.ndarray:
    """Flags items whose hash occurs twice or more in their text; without the first one unless ``keep_first``."""
    key = mix(hashes + text.astype(np.uint64) * np.uint64(_P_INVERSE))
    order = np.argsort(key, kind="stable")
    same = np.zeros(len(key) + 1, bool)
    same[1:-1] = key[order][1:] == key[order][:-1]
    out = np.zeros(len(key), bool)
    out[order] = same[:-1] | same[1:] if keep_first else same[:-1]
    return out
