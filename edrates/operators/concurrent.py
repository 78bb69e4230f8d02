"""Independent Spark jobs submitted together from driver threads.

Permutation tests and similar repeats are independent jobs, and each
one over an aggregated model table is short.  Submitted one
after the other they leave most of the cluster idle; from a few driver threads
Spark schedules them side by side.  Results keep the order of the inputs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

#: Jobs in flight at once.
MAX_CONCURRENT = 4


def run_together(tasks: Sequence[Callable[[], T]], max_concurrent: int = MAX_CONCURRENT) -> list[T]:
    """Run the callables from up to ``max_concurrent`` threads; results in input order."""
    if len(tasks) <= 1 or max_concurrent <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_concurrent, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))
