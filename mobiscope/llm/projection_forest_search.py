"""Approximate nearest neighbours with a forest of random-projection trees.

Each block of candidates is indexed whole by several trees, which halve the
points again and again at the median of a random projection. A query's place in
a queue of leaves is its largest distance to a cut on the wrong side of which a
leaf lies. All trees share the queue; the first leaves are searched, and what
they hold is ranked by the exact measure.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiscope.llm.tables import read
from mobiscope.llm.vector_blocks import best_partners, keep_best, usable

TREES = 4
LEAF_POINTS = 128
QUERIES_AT_ONCE = 256


def projection_leaves(points: np.ndarray, queries: np.ndarray, rng: np.random.Generator) -> list[tuple]:
    """The leaves of one tree as (row numbers, detour of each query); the detour is 0 in a query's own leaf."""
    leaves, open_nodes = [], [(np.arange(len(points)), np.zeros(len(queries)))]
    while open_nodes:
        rows, detour = open_nodes.pop()
        if len(rows) <= LEAF_POINTS:
            leaves.append((rows, detour))
            continue
        direction = rng.standard_normal(points.shape[1])
        direction /= np.linalg.norm(direction)
        place = points[rows] @ direction
        order = np.argsort(place, kind="stable")
        half = len(rows) // 2
        margin = queries @ direction - (place[order[half - 1]] + place[order[half]]) / 2
        open_nodes.append((rows[order[:half]], np.maximum(detour, margin)))
        open_nodes.append((rows[order[half:]], np.maximum(detour, -margin)))
    return leaves


def forest_search(share: float, seed: int = 0):
    """A block search that looks into the first ``share`` of all leaves in each query's queue."""

    def search(query_ids, queries, ids, vectors, k):
        # With one more component all candidates are equally long, and the nearest has the largest inner product.
        norms = (vectors**2).sum(axis=1)
        points = np.column_stack([vectors, np.sqrt(norms.max() - norms)])
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True) * np.sqrt(norms.max())
        asked = np.column_stack([unit, np.zeros(len(queries))])
        rng = np.random.default_rng(seed)
        leaves = [leaf for _ in range(TREES) for leaf in projection_leaves(points, asked, rng)]
        queue = np.argsort(np.stack([detour for _, detour in leaves], axis=1), axis=1, kind="stable")
        first = queue[:, : int(np.ceil(share * len(leaves)))]
        visits = np.zeros((len(queries), len(leaves)), bool)
        np.put_along_axis(visits, first, True, axis=1)
        parts = []
        for start in range(0, len(queries), QUERIES_AT_ONCE):
            rows = slice(start, start + QUERIES_AT_ONCE)
            found = np.full((len(queries[rows]), len(ids)), -np.inf)
            for leaf, (members, _) in enumerate(leaves):
                here = np.flatnonzero(visits[rows, leaf])
                found[np.ix_(here, members)] = queries[rows][here] @ vectors[members].T
            found[query_ids[rows][:, None] == ids] = -np.inf
            worst = np.partition(found, -k, axis=1)[:, -k]
            parts.append(_best_of(found, worst, k))
        return tuple(np.concatenate(x) for x in zip(*parts))

    return search


def _best_of(found: np.ndarray, worst: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best columns of each row, from those that reach the row's kth score."""
    partner, score = np.zeros((len(found), k), np.int64), np.full((len(found), k), -np.inf)
    for row, limit in enumerate(worst):
        reach = np.flatnonzero(found[row] >= limit)
        partner[row : row + 1], score[row : row + 1] = keep_best(reach[None], found[row, reach][None], k)
    return partner, score


def nearest_vectors(queries: DataFrame, candidates: DataFrame, k: int, share: float = 0.5) -> DataFrame:
    """About the ``k`` candidates with the largest inner product for each query.

    ``share`` is the part of all leaves that is searched: more finds more and
    takes longer. Vectors without structure need about half for a recall over
    0.9; well clustered ones need far less. Tables, result and ties are those of
    the exact search, but vectors of length zero take no part either.
    """
    fit = [
        t.select("id", "vector").where(usable(F.col("vector")) & F.exists("vector", lambda x: x != 0))
        for t in (queries, candidates)
    ]
    return best_partners(*fit, k, forest_search(share))


def nearest_embeddings(spark, tables_dir: str, k: int = 20, every: int = 20) -> DataFrame:
    """About the ``k`` nearest partners of every 20th vector."""
    vectors = read(spark, tables_dir, "embeddings", "vec_id", "embedding").select(
        F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector")
    )
    return nearest_vectors(vectors.where(F.col("id") % every == 0), vectors, k)
