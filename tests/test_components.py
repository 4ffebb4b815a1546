"""Components against a plain union-find, on graphs built here."""

from __future__ import annotations

import random

from tallyspark.operators.components import connected_components


def _union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = root(a), root(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: root(x) for x in list(parent)}


def test_chain_star_and_random_graph(spark):
    rng = random.Random(3)
    chain = list(range(300))
    rng.shuffle(chain)
    edges = list(zip(chain, chain[1:]))
    edges += [(1000, k) for k in range(1001, 1100)]
    edges += [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)]
    edges = [(a, b) for a, b in edges if a != b]
    rows = spark.createDataFrame(edges + edges[:5] + [(7, 7), (None, 3)], "a long, b long")
    got = {r.id: r.component for r in connected_components(rows).collect()}
    assert got == _union_find(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
