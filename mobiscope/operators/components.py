"""Connected components of an undirected graph held as DataFrames.

The graph is rewritten until each component is a star around its smallest id.
Two rewriting steps alternate: the large star links every larger neighbour of
a vertex to the smallest id the vertex knows, the small star does the same for
the vertex and its smaller neighbours. Both keep the components as they are,
and because old centres are relinked too, the number of rounds grows with the
logarithm of a component's length, not with the length.

A step is a grouped minimum and an equi-join on the vertex. The minimum is
combined before its shuffle and a join splits hot keys, so no task needs all
neighbours of one vertex, and none ever holds a whole component. Each round is
checkpointed to the cluster's shared folder, which cuts the growing lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiscope.sources.tables import shared_dir


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest vertex id of its component.

    ``vertices`` has a column ``id``; ``edges`` has ``src`` and ``dst`` (either
    direction). Returns ``id, component``; a vertex without edges is its own
    component. Edges with a null end are ignored.
    """
    stars, _ = contract_to_stars(edges)
    return (
        vertices.select("id")
        .distinct()
        .join(stars, F.col("id") == F.col("high"), "left")
        .select("id", F.coalesce("low", "id").alias("component"))
    )


def contract_to_stars(edges: DataFrame) -> tuple[DataFrame, int]:
    """Rewrite ``src, dst`` into ``high, low``: each vertex and the smallest id of its component.

    The smallest vertex itself has no row. Also returns the number of rounds.
    """
    shared_dir(edges.sparkSession)
    pairs = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
        .distinct()
        .checkpoint()
    )
    rounds, before = 0, _fingerprint(pairs)
    while before[0]:
        pairs = _small_star(_large_star(pairs)).checkpoint()
        rounds += 1
        after = _fingerprint(pairs)
        if after == before:
            break
        before = after
    return pairs, rounds


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link the larger neighbours of each vertex to the smallest id among the vertex and its neighbours."""
    around = pairs.select(F.col("high").alias("at"), F.col("low").alias("other")).unionByName(
        pairs.select(F.col("low").alias("at"), F.col("high").alias("other"))
    )
    least = around.groupBy("at").agg(F.min("other").alias("near"))
    return (
        pairs.join(least, F.col("low") == F.col("at"))
        .select("high", F.least("low", "near").alias("low"))
        .distinct()
    )


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link each vertex and its smaller neighbours to the smallest of them."""
    least = pairs.groupBy("high").agg(F.min("low").alias("near"))
    moved = (
        pairs.join(least.withColumnRenamed("high", "at"), F.col("high") == F.col("at"))
        .where(F.col("low") != F.col("near"))
        .select(F.col("low").alias("high"), F.col("near").alias("low"))
    )
    return least.select("high", F.col("near").alias("low")).unionByName(moved).distinct()


def _fingerprint(pairs: DataFrame) -> tuple:
    """Row count and order-free hash sum; equal for equal sets of pairs."""
    hashed = F.xxhash64("high", "low").cast("decimal(38,0)")
    return tuple(pairs.agg(F.count(F.lit(1)), F.sum(hashed)).first())
