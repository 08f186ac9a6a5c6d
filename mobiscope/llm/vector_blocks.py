"""Best partners of query vectors, searched block by block.

Queries and candidates are dealt to blocks of bounded size by a hash of their
id. Each pair of a query block and a candidate block is one task, so neither
side is ever held whole anywhere; a task returns no more than ``k`` rows per
query, and the best of all blocks are kept.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray]]

CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 2048


def usable(vector) -> F.Column:
    """Whether a vector is there, not empty, and without null, NaN or infinite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def best_partners(queries: DataFrame, candidates: DataFrame, k: int, search: Search) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query, as ``search`` finds them in a block.

    Both tables have ``id`` and ``vector`` (array of double). Only vectors of
    equal length meet, and none meets a candidate with its own id. Returns
    ``query_id, rank, vec_id, score``, ties to the smaller ``vec_id``.
    """
    across = max(1, -(-candidates.count() // CANDIDATE_BLOCK))
    down = max(1, -(-queries.count() // QUERY_BLOCK))
    own = F.xxhash64("id")

    def placed(rows: DataFrame, column: F.Column, row: F.Column) -> DataFrame:
        return rows.select(
            "id", "vector", F.size("vector").alias("length"), column.alias("column"), row.alias("row")
        ).groupBy("length", "column", "row")

    def every(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def search_block(asked: pa.Table, held: pa.Table) -> pa.Table:
        return _search_block(asked, held, k, search)

    found = (
        placed(queries, every(across), F.pmod(own, F.lit(down)).cast("int"))
        .cogroup(placed(candidates, F.pmod(own, F.lit(across)).cast("int"), every(down)))
        .applyInArrow(search_block, "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table["id"].to_numpy()
    vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    return ids[order], vectors[order]


def _search_block(asked: pa.Table, held: pa.Table, k: int, search: Search) -> pa.Table:
    if not asked.num_rows or not held.num_rows:
        empty = pa.array([], pa.int64())
        return pa.table({"query_id": empty, "vec_id": empty, "score": pa.array([], pa.float64())})
    (query_ids, queries), (ids, vectors) = _matrix(asked), _matrix(held)
    partner, score = search(query_ids, queries, ids, vectors, min(k, len(ids)))
    row, place = np.nonzero(score > -np.inf)
    return pa.table(
        {"query_id": query_ids[row], "vec_id": ids[partner[row, place]], "score": score[row, place]}
    )


def keep_best(partner: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best columns of each row, ties to the smaller partner."""
    order = np.lexsort((partner, -score), axis=1)[:, :k]
    return np.take_along_axis(partner, order, 1), np.take_along_axis(score, order, 1)
