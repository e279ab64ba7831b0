"""Components of chains, hubs and random graphs."""

from __future__ import annotations

import random

import pytest

from chatlake.plans import components


def least_reachable(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {x: find(x) for x in parent if find(x) != x}


@pytest.mark.parametrize("order", ["rising", "falling", "random"])
def test_long_chains_end_in_few_rounds(spark, monkeypatch, order):
    nodes = list(range(1000))
    if order == "falling":
        nodes.reverse()
    if order == "random":
        random.Random(5).shuffle(nodes)
    rounds = []
    step = components._large_star
    monkeypatch.setattr(components, "_large_star", lambda e: rounds.append(1) or step(e))
    found = components.connected_components(spark.createDataFrame(list(zip(nodes, nodes[1:])), "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {n: 0 for n in range(1, 1000)}
    assert len(rounds) <= 14


def test_random_graph_with_loops_repeats_and_nulls(spark):
    rng = random.Random(7)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(140)]
    edges += edges[:20] + [(4, 4), (900, 900)] + [(500, 500 + i) for i in range(60)]
    table = spark.createDataFrame(edges + [(None, 1), (2, None)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(table).collect()}
    assert found == least_reachable(edges)


def test_no_edges(spark):
    assert components.connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
