"""Exact top-k search by inner product with a cover tree on each side.

Candidates and queries are both indexed by a cover tree: each node covers its
points with a ball, and its children cover them with smaller balls. For two
nodes, the centres and radii bound every inner product between their points. A
pair of nodes whose bound is below the worst kth score found so far in the query
node cannot improve any result, and is left out with all pairs beneath it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiscope.llm.tables import read
from mobiscope.llm.vector_blocks import best_partners, keep_best, usable

LEAF_POINTS = 256
SHRINK = 0.7


@dataclass
class Node:
    """A ball around ``centre`` that holds ``points`` (row numbers)."""

    centre: np.ndarray
    radius: float
    points: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, points: np.ndarray | None = None) -> Node:
    """Index rows of ``vectors``; each child's ball is smaller than its parent's by ``SHRINK`` or a small rest."""
    points = np.arange(len(vectors)) if points is None else points
    centre = vectors[points].mean(axis=0)
    distance = np.linalg.norm(vectors[points] - centre, axis=1)
    node = Node(centre, float(distance.max()), points)
    if len(points) <= LEAF_POINTS or node.radius == 0:
        return node
    rest = points[np.argsort(distance, kind="stable")]
    reach = SHRINK * node.radius
    while len(rest) > LEAF_POINTS:
        near = np.linalg.norm(vectors[rest] - vectors[rest[-1]], axis=1) <= reach
        if near.sum() < LEAF_POINTS // 4:
            # Balls of this size hold next to nothing here, so the nearest points share a leaf.
            order = np.argsort(np.linalg.norm(vectors[rest] - vectors[rest[-1]], axis=1), kind="stable")
            near = np.zeros(len(rest), bool)
            near[order[:LEAF_POINTS]] = True
        node.children.append(cover_tree(vectors, rest[near]) if near.sum() < len(points) else _leaf(vectors, rest))
        rest = rest[~near]
    if len(rest):
        node.children.append(_leaf(vectors, rest))
    return node


def _leaf(vectors: np.ndarray, points: np.ndarray) -> Node:
    centre = vectors[points].mean(axis=0)
    return Node(centre, float(np.linalg.norm(vectors[points] - centre, axis=1).max()), points)


def dual_tree_search(query_ids, queries, ids, vectors, k) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and scores of each query's ``k`` best candidates in a block; a missing one scores -inf."""
    partner = np.full((len(queries), k), len(ids) - 1)
    score = np.full((len(queries), k), -np.inf)
    size = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    slack = 1e-12 * size

    def bound(a: Node, b: Node) -> float:
        reach = np.linalg.norm(a.centre) * b.radius + a.radius * (np.linalg.norm(b.centre) + b.radius)
        return float(a.centre @ b.centre + reach) + slack

    def visit(a: Node, b: Node, limit: float) -> None:
        if limit < score[a.points, -1].min():
            return
        if not a.children and not b.children:
            found = queries[a.points] @ vectors[b.points].T
            found[query_ids[a.points][:, None] == ids[b.points]] = -np.inf
            better = np.flatnonzero(found.max(axis=1) >= score[a.points, -1])
            rows = a.points[better]
            merged = np.broadcast_to(b.points, (len(rows), len(b.points)))
            partner[rows], score[rows] = keep_best(
                np.hstack([partner[rows], merged]), np.hstack([score[rows], found[better]]), k
            )
            return
        pairs = [(x, y) for x in a.children or [a] for y in b.children or [b]]
        ranked = sorted(((bound(x, y), n) for n, (x, y) in enumerate(pairs)), reverse=True)
        for limit, n in ranked:
            visit(*pairs[n], limit)

    visit(cover_tree(queries), cover_tree(vectors), np.inf)
    return partner, score


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query, exactly.

    Both tables have ``id`` and ``vector`` (array of double); other columns are
    ignored. Vectors that are null or hold null, NaN or infinite components take
    no part, and a query does not find its own id. Returns ``query_id, rank,
    vec_id, score``, ties to the smaller ``vec_id``; fewer rows if there are
    fewer candidates. Ids should be unique; a repeated one is listed repeatedly.
    """
    fit = [t.select("id", "vector").where(usable(F.col("vector"))) for t in (queries, candidates)]
    return best_partners(*fit, k, dual_tree_search)


def top_vectors_by_rounded_product(spark, tables_dir: str, k: int = 5, every: int = 50) -> DataFrame:
    """The ``k`` best partners of every 50th vector, with components rounded down to 256ths."""
    vectors = read(spark, tables_dir, "embeddings", "vec_id", "embedding").select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: F.when(
            F.abs(x) < float("inf"), F.floor(x.cast("double") * 256).cast("double")
        )).alias("vector"),
    )
    found = exact_top_k(vectors.where(F.col("id") % every == 0), vectors, k)
    return found.withColumn("score", F.col("score").cast("long"))
