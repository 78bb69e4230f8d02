"""The conversation trie against one built turn by turn, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from edrates.llm.prefix_trie import conversation_trie


def plain_trie(rows: list[tuple], members: list[int]) -> list[tuple]:
    turns = defaultdict(list)
    for conv, at, role, text in rows:
        if conv is not None:
            turns[conv].append((at is not None, at or 0, role or "", text or ""))
    convs = {c: [t[2:] for t in sorted(turns[c])] for c in {*turns, *members}}
    nodes, children = defaultdict(list), defaultdict(list)
    for conv, own in convs.items():
        for depth in range(len(own) + 1):
            nodes[tuple(own[:depth])].append(conv)
    for node in nodes:
        if node:
            children[node[:-1]].append(node)
    totals, out = {}, []
    for node in sorted(nodes, key=len, reverse=True):
        saved = (len(nodes[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below = [totals[c] for c in children[node]]
        totals[node] = sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below)
        ends = ",".join(str(c) for c in sorted(nodes[node]) if len(convs[c]) == len(node))
        out.append((min(nodes[node]), len(node), min(nodes[node[:-1]]) if node else None, len(nodes[node]), len(children[node]),
                    *totals[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def test_trie(spark):
    rng = random.Random(7)
    rows = []
    for conv in range(3000):  # some of one turn or none, many equal, one long, ids far apart
        size = 37 if conv == 5 else rng.choice([0, 1, 2, 3, 5, 9])
        rows += [(conv * 7, at, rng.choice(["user", None]) if at > 1 else "user", rng.choice(["é", "", "hello"]) if at > 2 else "hi")
                 for at in range(size)]
    rows += [(7, None, "user", "first"), (None, 1, "user", "of no conversation")]
    members = list(range(0, 21000, 7))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(5)
    named = spark.createDataFrame([(m,) for m in [*members, members[0]]] + [(None,)], "id long")
    found = conversation_trie(turns, named)
    assert sorted((tuple(r)[:8] for r in found.collect()), key=repr) == plain_trie(rows, members)
    assert conversation_trie(turns.limit(0)).count() == 0
