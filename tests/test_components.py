"""Connected components against a plain union of sets."""

from __future__ import annotations

import random

from marketpulse.operators.components import connected_components


def _expected(pairs):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in pairs:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {x: find(x) for x in root}


def _found(spark, pairs, kind="long"):
    links = spark.createDataFrame(pairs, f"a {kind}, b {kind}")
    rows = connected_components(links).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_chain_star_and_random_links(spark):
    draw = random.Random(5)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    mixed = [(draw.randrange(300, 400), draw.randrange(300, 400)) for _ in range(70)]
    pairs = chain + star + mixed + [(1, 1), (None, 5), (5, None), (100, 101)]
    assert _found(spark, pairs) == _expected(pairs)


def test_text_nodes_and_no_links(spark):
    assert _found(spark, [("b", "a"), ("b", "c")], "string") == {"a": "a", "b": "a", "c": "a"}
    assert _found(spark, []) == {}
