"""Mixing sources to target weights by Poisson replication.

Each source has a rate at which its documents should repeat to reach its share
of the mixture. A document's number of copies is drawn from a Poisson
distribution with that mean: a hash of the document is looked up in the
distribution's cumulative probabilities, so a rerun or a recomputed task draws
the same number. The copies are then dealt out and ordered by another hash.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiscope.llm.tables import read, shuffle_partitions
from mobiscope.sources.tables import shared_dir

# A rate above this is drawn as the sum of several equal draws, which has the same distribution.
LARGEST_DRAW = 16
BROADCAST_SOURCES = 10_000


def mix_sources(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    temperature: float = 0.5,
    size: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    copy_col: str | None = "copy",
) -> DataFrame:
    """Repeat and drop documents so that sources reach their target weights, in random order.

    ``weights`` gives the target weight of each source (others get 0). Without
    it, weights are document counts to the power ``temperature``: 1 leaves the
    mixture as it is, 0 makes all sources equal. The result has about ``size``
    times the input's rows, with all columns and ``copy_col``, counted from 1 (a column
    of that name is replaced; None adds none). Null is a source of its own. Rows equal
    in id and text get the same number of copies.
    """
    shared_dir(docs.sparkSession)
    counts = docs.groupBy(F.col(source_col).alias("mixed_source")).agg(F.count(F.lit(1)).alias("rows"))
    if weights is None:
        weight = F.pow("rows", F.lit(temperature))
    else:
        known = [F.when(F.col("mixed_source").eqNullSafe(F.lit(s)), F.lit(float(w))) for s, w in weights.items()]
        weight = F.coalesce(*known, F.lit(0.0))
    weighed = counts.withColumn("weight", weight).checkpoint()
    total = weighed.agg(F.count(F.lit(1)).alias("sources"), F.sum("rows").alias("rows"), F.sum("weight").alias("weight")).first()
    rate = F.col("weight") / F.col("rows") * ((total["rows"] or 0) * size / (total["weight"] or math.inf))
    rates = weighed.select("mixed_source", rate.alias("rate")).select(
        "mixed_source", F.ceil(F.col("rate") / LARGEST_DRAW).cast("int").alias("draws"), "rate"
    )
    rates = rates.where(F.col("draws") > 0).select(
        "mixed_source", "draws", poisson_steps(F.col("rate") / F.col("draws")).alias("steps")
    )
    if total["sources"] <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    # The documents travel as one struct, so their columns can have any names.
    document = docs.select(F.struct("*").alias("document"))
    key = [F.col("document")[id_col], F.col("document")[text_col]]
    drawn = document.join(rates, F.col("document")[source_col].eqNullSafe(F.col("mixed_source"))).select(
        "document", F.explode(F.sequence(F.lit(1), F.nullif(_copies(seed, *key), F.lit(0)))).alias("number")
    )
    dealt = (
        drawn.withColumn("place", F.xxhash64(*key, "number", F.lit(seed)))
        .repartition(shuffle_partitions(docs.sparkSession), "place")
        .sortWithinPartitions("place")
    )
    number = [F.col("number").alias(copy_col)] if copy_col else []
    return dealt.select(*[F.col("document")[c].alias(c) for c in docs.columns if c != copy_col], *number)


def poisson_steps(mean: F.Column) -> F.Column:
    """Cumulative probabilities of 0, 1, 2, ... for a mean up to ``LARGEST_DRAW``, until they no longer grow."""
    first = F.exp(-mean)
    start = F.struct(first.alias("p"), first.alias("sum"), F.array(first).alias("steps"))

    def add(so_far: F.Column, k: F.Column) -> F.Column:
        p = so_far["p"] * mean / k
        total = so_far["sum"] + p
        return F.struct(p.alias("p"), total.alias("sum"), F.concat(so_far["steps"], F.array(total)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(6 * LARGEST_DRAW)), start, add)["steps"]


def _copies(seed: int, doc_id: F.Column, text: F.Column) -> F.Column:
    """Sum over the draws of the number of steps below a uniform number from 0 to 1."""
    document = F.xxhash64(doc_id, text, F.lit(seed))

    def draw(total: F.Column, n: F.Column) -> F.Column:
        uniform = F.shiftrightunsigned(F.xxhash64(document, n), 11) / float(1 << 53)
        return total + F.size(F.filter(F.col("steps"), lambda step: step <= uniform))

    return F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), draw)


def mixed_documents(spark, tables_dir: str) -> DataFrame:
    """The documents with large sources thinned and small ones repeated, by the square root of their sizes."""
    return mix_sources(read(spark, tables_dir, "documents", "*"))
