"""Dwell time: seconds from a ping to the subscriber's next ping in the same clock hour.

Pings of a subscriber-hour are ordered by time, then ``ping_id``; the last
ping of the hour gets 0, so dwell never crosses an hour boundary.

Skew: a single subscriber (a network probe) or a single re-delivered ping can
hold a large share of all rows, so a window over raw rows keyed by
subscriber-hour would push that share into one task. Instead rows are first
reduced to one row per subscriber-hour-second with a grouped aggregate, which
Spark combines map-side before the shuffle. Within one second every ping but
the last has dwell 0, and the last one gets the gap to the next occupied
second, so the window only ever sees at most 3,600 rows per subscriber-hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_KEYS = ["subscriber_id", "hour_start"]


def _gap_to_next_second() -> F.Column:
    w = Window.partitionBy(*HOUR_KEYS).orderBy("sec")
    return F.coalesce(F.lead("sec").over(w) - F.col("sec"), F.lit(0)).cast("long")


def second_profile(typed: DataFrame) -> DataFrame:
    """One row per subscriber-hour-second, with what the centre and dwell need.

    Columns: ``subscriber_id, hour_start, local_date, hour, sec, n`` (rows),
    ``n_loc`` (rows with x and y), ``sx, sy, var_x, var_y`` (coordinate
    sums and variances over located rows), ``last_loc, last_x, last_y``
    (the second's last ping, by ``ping_id``) and ``gap`` (its dwell).
    """
    located = F.col("x").isNotNull() & F.col("y").isNotNull()
    # Every aggregate keeps a fixed-width buffer, so Spark can use hash
    # aggregation with a map-side partial step; max_by picks the coordinates
    # of the second's highest ping_id (its copies are identical).
    per_second = typed.groupBy(*HOUR_KEYS, "sec").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(located, 1)).alias("n_loc"),
        F.sum(F.when(located, F.col("x"))).alias("sx"),
        F.sum(F.when(located, F.col("y"))).alias("sy"),
        F.var_pop(F.when(located, F.col("x"))).alias("var_x"),
        F.var_pop(F.when(located, F.col("y"))).alias("var_y"),
        F.max_by("x", "ping_id").alias("last_x"),
        F.max_by("y", "ping_id").alias("last_y"),
    )
    return per_second.select(
        *HOUR_KEYS,
        F.to_date("hour_start").alias("local_date"),
        F.hour("hour_start").alias("hour"),
        "sec",
        "n",
        "n_loc",
        "sx",
        "sy",
        "var_x",
        "var_y",
        (F.col("last_x").isNotNull() & F.col("last_y").isNotNull()).alias("last_loc"),
        "last_x",
        "last_y",
        _gap_to_next_second().alias("gap"),
    )


def ping_dwell(typed: DataFrame) -> DataFrame:
    """Each valid row with its ``dwell`` in whole seconds.

    ``typed`` must carry ``row_key``, a stable identity of each stored row
    (see :func:`mobiscope.sources.tables.read_table`). Copies of a ping are
    interchangeable, so the row with the highest ``(ping_id, row_key)`` of each
    occupied second carries the gap and the gap is joined back on its row key. The
    join key includes the row key, so a hot subscriber or a heavily repeated
    ping still spreads evenly over partitions.
    """
    if "row_key" not in typed.columns:
        raise ValueError("ping_dwell needs a row_key column; read pings with row_key=True")
    w = Window.partitionBy(*HOUR_KEYS).orderBy("sec")
    # The carrier is the row with the highest (ping_id, row_key): a choice that
    # does not depend on the order rows arrive in, so a stage recomputed after
    # a lost executor picks the same row the join already used.
    carriers = (
        typed.groupBy(*HOUR_KEYS, "sec")
        .agg(F.max(F.struct("ping_id", "row_key")).alias("last"))
        .select(
            *HOUR_KEYS,
            F.col("last.row_key").alias("row_key"),
            F.coalesce(F.lead("sec").over(w) - F.col("sec"), F.lit(0)).cast("long").alias("_gap"),
        )
    )
    return (
        typed.join(carriers, [*HOUR_KEYS, "row_key"], "left")
        .withColumn("dwell", F.coalesce(F.col("_gap"), F.lit(0)).cast("long"))
        .drop("_gap")
    )
