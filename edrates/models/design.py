"""Model terms and design rows.

Terms are plain Python objects rather than a formula string.  Factor levels
are found with one distributed ``distinct`` per factor (the number of levels,
not of rows, reaches the driver); each task then builds its own design rows
from the level lists.  Column order and names follow the usual treatment
coding: intercept, main effects in the order given, then interactions, each
factor's first level as baseline, names such as ``Age18-24`` and
``Age18-24:Deprivation2``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Factor:
    """A categorical term; ``levels`` fixes their order (the first is the baseline)."""
    name: str
    levels: tuple | None = None


@dataclass(frozen=True)
class Numeric:
    """A numeric term entering linearly."""
    name: str


@dataclass(frozen=True)
class Interaction:
    """Product of two factors' non-baseline indicator columns."""
    left: str
    right: str


Term = Factor | Numeric | Interaction


@dataclass
class Design:
    """Resolved terms: level lists and the names of the design columns."""
    factors: dict[str, list]
    terms: list
    columns: list[str] = field(default_factory=list)

    @property
    def inputs(self) -> list[str]:
        names = []
        for t in self.terms:
            for n in ((t.left, t.right) if isinstance(t, Interaction) else (t.name,)):
                if n not in names:
                    names.append(n)
        return names

    def matrix(self, pdf: pd.DataFrame) -> np.ndarray:
        """Design rows for a batch of model-frame rows (intercept first)."""
        n = len(pdf)
        blocks = [np.ones((n, 1))]
        ind = {}
        for name, levels in self.factors.items():
            codes = pd.Categorical(pdf[name], categories=levels).codes
            m = np.zeros((n, max(len(levels) - 1, 0)))
            rows = np.nonzero(codes > 0)[0]
            m[rows, codes[rows] - 1] = 1.0
            ind[name] = m
        for t in self.terms:
            if isinstance(t, Factor):
                blocks.append(ind[t.name])
            elif isinstance(t, Numeric):
                blocks.append(pdf[t.name].to_numpy(dtype=float).reshape(-1, 1))
        for t in self.terms:
            if isinstance(t, Interaction):
                a, b = ind[t.left], ind[t.right]
                blocks.append((a[:, :, None] * b[:, None, :]).transpose(0, 2, 1).reshape(n, -1))
        return np.hstack(blocks)


def _level_sort_key(v):
    return (0, v) if not isinstance(v, str) else (1, v)


def resolve(df: DataFrame, terms: Sequence[Term]) -> Design:
    """Find the levels of every factor (one small distinct query each) and name the columns."""
    factors: dict[str, list] = {}
    given = {t.name: t.levels for t in terms if isinstance(t, Factor) and t.levels}
    wanted = list(dict.fromkeys(n for t in terms if not isinstance(t, Numeric)
                                for n in ((t.left, t.right) if isinstance(t, Interaction) else (t.name,))))
    found = {}
    if wanted:
        # one job: the distinct levels of every factor (bounded by level counts, not rows)
        row = df.agg(*[F.collect_set(n).alias(n) for n in wanted]).first()
        found = {n: row[n] for n in wanted}
    for n in wanted:
        present = [v for v in found[n] if v is not None]
        if n in given:
            keep = set(present)
            factors[n] = [lv for lv in given[n] if lv in keep]
        else:
            factors[n] = sorted(present, key=_level_sort_key)
    cols = ["(Intercept)"]
    for t in terms:
        if isinstance(t, Factor):
            cols += [f"{t.name}{lv}" for lv in factors[t.name][1:]]
        elif isinstance(t, Numeric):
            cols.append(t.name)
    for t in terms:
        if isinstance(t, Interaction):
            for rv in factors[t.right][1:]:
                for lv in factors[t.left][1:]:
                    cols.append(f"{t.left}{lv}:{t.right}{rv}")
    return Design(factors=factors, terms=list(terms), columns=cols)
