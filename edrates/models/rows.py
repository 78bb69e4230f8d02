"""The design of a chunk of rows, with what many rows share held once.

Cells of a table have few different months, ages and departments, so most design
rows repeat.  ``DesignRows`` works out each different one once and adds up weights by
design row before any product of columns, so a row costs a few additions
however many columns the design has.  Numeric terms, whose values seldom repeat, are kept
beside it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from edrates.models.design import Numeric

#: Rows that a task works on at a time.
CHUNK_ROWS = 50_000


def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches joined to tables of about ``CHUNK_ROWS`` rows, none of them empty."""
    held, n = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            n += batch.num_rows
        if n >= CHUNK_ROWS:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if held:
        yield pa.Table.from_batches(held)


def numbers(table: pa.Table, name: str) -> np.ndarray:
    """A numeric column as doubles, null as NaN."""
    return table[name].cast(pa.float64()).to_numpy()


def coded(table: pa.Table, name: str) -> tuple[np.ndarray, pa.Array]:
    """A column as places in the list of its different values, of which null is one, and that list."""
    found = pc.dictionary_encode(table[name].combine_chunks(), null_encoding="encode")
    if isinstance(found, pa.ChunkedArray):
        found = found.combine_chunks()
    return found.indices.to_numpy().astype(np.int64), found.dictionary


def distinct_rows(table: pa.Table, names: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Where each different row of the named columns stands first, and for each row its place among them."""
    code, size = np.zeros(len(table), np.int64), 1
    for name in names:
        more, values = coded(table, name)
        if size * len(values) > 2 ** 62:
            _, code = np.unique(code, return_inverse=True)
            size = int(code.max()) + 1
        code, size = code * len(values) + more, size * len(values)
    if size > 4 * len(table):
        _, first, at = np.unique(code, return_index=True, return_inverse=True)
        return first, at
    first = np.full(size, -1)
    first[code[::-1]] = np.arange(len(table))[::-1]
    present = first >= 0
    return first[present], (np.cumsum(present) - 1)[code]


class DesignRows:
    """Products of a chunk's design rows, which are never all laid out."""

    def __init__(self, design, table: pa.Table):
        shared = [*design.param.factors, *[s.name for s, *_ in design.smooths], *[w.name for w, *_ in design.walks],
                  *[r.name for r, _ in design.randoms]]
        own = [t.name for t in design.param.terms if isinstance(t, Numeric) and t.name not in shared]
        first, self.at = distinct_rows(table, list(dict.fromkeys(shared)))
        frame = table.select(list(dict.fromkeys(shared))).take(pa.array(first)).to_pandas()
        if not shared:
            frame = frame.reindex(range(len(first)))
        self.shared = design.matrix(frame.assign(**dict.fromkeys(own, 0.0)))
        self.columns = [design.param.columns.index(name) for name in own]
        self.own = np.column_stack([numbers(table, name) for name in own]) if own else np.zeros((len(table), 0))

    def times(self, beta: np.ndarray) -> np.ndarray:
        """``X beta``."""
        return (self.shared @ beta)[self.at] + self.own @ beta[self.columns]

    def summed(self, v: np.ndarray) -> np.ndarray:
        """``X'v``."""
        out = self.shared.T @ np.bincount(self.at, v, len(self.shared))
        out[self.columns] += self.own.T @ v
        return out

    def gram(self, w: np.ndarray) -> np.ndarray:
        """``X'WX``."""
        out = self.shared.T @ (self.shared * np.bincount(self.at, w, len(self.shared))[:, None])
        for k, j in enumerate(self.columns):
            cross = self.shared.T @ np.bincount(self.at, w * self.own[:, k], len(self.shared))
            out[:, j] += cross
            out[j] += cross
        out[np.ix_(self.columns, self.columns)] += self.own.T @ (self.own * w[:, None])
        return out

    def summed_by(self, level: np.ndarray, levels: int, w: np.ndarray) -> np.ndarray:
        """A row for each of the ``levels``, all of which have rows: the sum of its design rows, weighted."""
        k = len(self.shared)
        if levels * k <= 8 * len(level):
            out = np.bincount(level * k + self.at, w, levels * k).reshape(levels, k) @ self.shared
        else:
            order = np.argsort(level, kind="stable")
            starts = np.flatnonzero(np.diff(level[order], prepend=-1))
            out = np.add.reduceat(self.shared[self.at[order]] * w[order, None], starts)
        for i, j in enumerate(self.columns):
            out[:, j] += np.bincount(level, w * self.own[:, i], levels)
        return out
