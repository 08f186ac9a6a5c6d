"""Validation of raw pings.

A raw ping is valid when it has a subscriber id and a strictly well-formed
local time (see :mod:`mobiscope.functions.timeparse`). Missing coordinates do
not reject a ping: it still counts in activity totals, it just cannot be
placed on the map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiscope.functions import timeparse

REASON_NULL_ID = "null_id"
REASON_NULL_TIME = "null_time"
REASON_BAD_TIME = "bad_time"


def rejection_reason(subscriber_id: Column, date_time: Column, event_time: Column) -> Column:
    """First rule a row fails, or NULL for a valid row."""
    return (
        F.when(subscriber_id.isNull(), F.lit(REASON_NULL_ID))
        .when(date_time.isNull(), F.lit(REASON_NULL_TIME))
        .when(event_time.isNull(), F.lit(REASON_BAD_TIME))
    )


def with_parsed_time(raw: DataFrame) -> DataFrame:
    """Add ``event_time`` (local ``timestamp_ntz``, NULL when malformed) and ``reason``."""
    parsed = raw.withColumn("event_time", timeparse.parse_local_time(F.col("date_time")))
    return parsed.withColumn(
        "reason", rejection_reason(F.col("subscriber_id"), F.col("date_time"), F.col("event_time"))
    )


def typed_pings(raw: DataFrame) -> DataFrame:
    """Every valid raw row, repeats included, with its local time parts.

    Columns: ``ping_id, subscriber_id, event_time, local_date, hour,
    hour_start, sec (second of the hour), x, y, received_at``, plus
    ``row_key`` when the raw rows carry one.
    """
    # The null checks are plain predicates so the scan can apply them.
    present = raw.where(F.col("subscriber_id").isNotNull() & F.col("date_time").isNotNull())
    parsed = with_parsed_time(present).where(F.col("event_time").isNotNull())
    t = F.col("event_time")
    extra = ["row_key"] if "row_key" in raw.columns else []
    return parsed.select(
        "ping_id",
        "subscriber_id",
        "event_time",
        F.to_date(t).alias("local_date"),
        F.hour(t).alias("hour"),
        timeparse.hour_start(t).alias("hour_start"),
        timeparse.second_of_hour(t).alias("sec"),
        "x",
        "y",
        "received_at",
        *extra,
    )


def rejected_pings(raw: DataFrame) -> DataFrame:
    """Every rejected raw row, repeats included, with the first rule it fails."""
    return (
        with_parsed_time(raw)
        .where(F.col("reason").isNotNull())
        .select("ping_id", "subscriber_id", "date_time", "received_at", "reason")
    )


def distinct_pings(typed: DataFrame) -> DataFrame:
    """One row per ``ping_id``, keeping the first-received copy.

    Copies of one ping are interchangeable; choosing the least
    ``(received_at, ...)`` makes the pick deterministic even if they were not.
    Written as a grouped ``min`` so partial aggregation collapses repeated
    copies before the shuffle, however many copies one ping has.
    """
    keep = F.min(
        F.struct("received_at", "subscriber_id", "event_time", "local_date", "hour", "x", "y")
    ).alias("k")
    return typed.groupBy("ping_id").agg(keep).select(
        "ping_id",
        F.col("k.subscriber_id").alias("subscriber_id"),
        F.col("k.event_time").alias("event_time"),
        F.col("k.local_date").alias("local_date"),
        F.col("k.hour").alias("hour"),
        F.col("k.x").alias("x"),
        F.col("k.y").alias("y"),
        F.col("k.received_at").alias("received_at"),
    )
