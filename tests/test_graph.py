"""Connected components against a union-find, on graphs built to be slow or lopsided."""

import random

from airpulse.operators.graph import connected_components


def _brute(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def _labels(spark, edges):
    return {r.id: r.label for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}


def test_chain_of_a_thousand_links(spark):
    edges = [(i, i + 1) for i in range(1000)] + [(5000, 5000), (None, 3)]
    assert _labels(spark, edges) == {i: 0 for i in range(1001)} | {5000: 5000}


def test_random_graph_and_star(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(600), rng.randrange(600)) for _ in range(420)] + [(1000, 1001 + i) for i in range(300)]
    assert _labels(spark, edges + edges[:50]) == _brute(edges)


def test_no_edges(spark):
    assert _labels(spark, []) == {}
