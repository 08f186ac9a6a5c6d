"""Dealing rows over many small tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(rows: DataFrame, *columns: str) -> DataFrame:
    """Deal ``rows`` by ``columns`` over all of the session's shuffle partitions.

    Adaptive execution merges partitions that are small when packed for a shuffle. Rows that a
    task then sorts or groups by nearly unique keys take many times that in memory, so here they stay apart.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)
