"""Connected components: long chains, hubs and odd edges against a union-find."""

from __future__ import annotations

import random

from mobiscope.operators.components import connected_components, contract_to_stars


def union_find(ids, edges):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {i: root(i) for i in ids}


def labels(spark, ids, edges):
    vertices = spark.createDataFrame([(i,) for i in ids], "id long")
    links = spark.createDataFrame(edges, "src long, dst long")
    return {r["id"]: r["component"] for r in connected_components(vertices, links).collect()}


def test_serpentine_of_1800_cells_needs_few_rounds(spark):
    width, height = 60, 30
    walk = [y * width + (x if y % 2 == 0 else width - 1 - x) for y in range(height) for x in range(width)]
    links = spark.createDataFrame(list(zip(walk, walk[1:])), "src long, dst long")
    stars, rounds = contract_to_stars(links)
    assert {tuple(r) for r in stars.collect()} == {(i, 0) for i in range(1, width * height)}
    assert rounds <= 24


def test_two_armed_and_shuffled_chains(spark):
    arms = [(i, i + 2) for i in range(600)] + [(0, 1)]
    assert set(labels(spark, range(602), arms).values()) == {0}
    order = list(range(500))
    random.Random(3).shuffle(order)
    assert set(labels(spark, range(500), list(zip(order, order[1:]))).values()) == {0}


def test_random_graph_matches_union_find(spark):
    rng = random.Random(7)
    ids = list(range(400))
    edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(260)] + [(399, i) for i in range(300, 360)]
    assert labels(spark, ids, edges) == union_find(ids, edges)


def test_no_edges_loops_and_nulls(spark):
    assert labels(spark, [3, 5], []) == {3: 3, 5: 5}
    assert labels(spark, [3, 5], [(3, 3), (None, 5), (5, None)]) == {3: 3, 5: 5}
