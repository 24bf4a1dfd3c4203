"""Connected components against union-find, and the number of rounds on a long chain."""

from __future__ import annotations

import random

from pricelens import session
from pricelens.operators.components import connected_components


def union_find(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            x, y = root(a), root(b)
            parent[max(x, y)] = min(x, y)
    return {x: root(x) for x in parent}


def components(spark, links):
    rows = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_matches_union_find(spark):
    rng = random.Random(5)
    links = [(rng.randrange(120), rng.randrange(120)) for _ in range(70)]
    links += links[:5] + [(3, 3), (None, 4), (500, None)]
    assert components(spark, links) == union_find(links)


def test_no_links(spark):
    assert components(spark, []) == {}


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    passes = []
    keep = session.stored
    monkeypatch.setattr(session, "stored", lambda df: passes.append(1) or keep(df))
    order = list(range(1000))
    random.Random(1).shuffle(order)
    found = components(spark, list(zip(order, order[1:])))
    assert set(found.values()) == {0} and len(found) == 1000
    assert len(passes) <= 20
