"""Ping ingest: validate raw pings, quarantine rejects and publish typed pings.

Also the data-quality reports on the raw feed (daily quality counts,
re-delivered pings, lateness, heavy subscribers, activity and volume).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiscope import schemas
from mobiscope.config import UTC_OFFSET_HOURS
from mobiscope.functions import timeparse
from mobiscope.operators import validate
from mobiscope.operators.ranking import top_k_per_group
from mobiscope.operators.spread import spread
from mobiscope.sources import tables

TYPED_COLUMNS = [f.name for f in schemas.TYPED_PINGS.fields]


def ingest(raw: DataFrame) -> DataFrame:
    """One row per distinct valid ``ping_id``, typed (see :func:`validate.distinct_pings`)."""
    return validate.distinct_pings(validate.typed_pings(raw)).select(*TYPED_COLUMNS)


def run_ping_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected raw row with the first rule it fails."""
    return validate.rejected_pings(tables.read_table(spark, tables_dir, "pings"))


def run_ping_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate, de-duplicate and publish typed pings by local date; quarantine rejects.

    Publishes ``typed_pings`` partitioned by ``local_date`` and ``quarantine``
    under ``out_dir`` (default: this job's folder under the shared folder).
    Both writes replace their targets, so a rerun after a stop leaves the
    same tables. Returns the published typed pings.
    """
    out_dir = out_dir or tables.output_dir(spark, "ingest", tables_dir)
    raw = tables.read_table(spark, tables_dir, "pings")
    tables.write_layer(validate.rejected_pings(raw), f"{out_dir}/quarantine")
    tables.write_layer(ingest(raw), f"{out_dir}/typed_pings", partition_by=["local_date"])
    return tables.read_layer(spark, f"{out_dir}/typed_pings", schemas.TYPED_PINGS).select(*TYPED_COLUMNS)


# ---------------------------------------------------------------- quality reports


def ping_quality_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts per UTC arrival date: valid rows, rejection reasons, missing positions, repeats."""
    parsed = validate.with_parsed_time(tables.read_table(spark, tables_dir, "pings"))
    reason = F.col("reason")
    # received_at is an instant; its UTC calendar date does not depend on the session zone.
    arrival = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int"))
    return (
        parsed.groupBy(arrival.alias("arrival_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(reason.isNull(), 1)).alias("valid"),
            F.count(F.when(reason == validate.REASON_NULL_ID, 1)).alias("null_id"),
            F.count(F.when(reason == validate.REASON_NULL_TIME, 1)).alias("null_time"),
            F.count(F.when(reason == validate.REASON_BAD_TIME, 1)).alias("bad_time"),
            F.count(F.when(F.col("x").isNull() | F.col("y").isNull(), 1)).alias("null_position"),
            (F.count(F.lit(1)) - F.count_distinct("ping_id")).alias("repeats"),
        )
        .select(
            "arrival_date",
            *[
                F.col(c).cast("long").alias(c)
                for c in ("rows", "valid", "null_id", "null_time", "bad_time", "null_position", "repeats")
            ],
        )
    )


def duplicate_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ping ids delivered more than once, with copy count and whether all copies are equal.

    Copies are equal when they form one distinct row over all columns (NULL
    equal to NULL). A single distinct aggregate over the row struct keeps the
    plan to two aggregation steps, both combined map-side, so a ping repeated
    very many times is collapsed before any shuffle.
    """
    raw = tables.read_table(spark, tables_dir, "pings")
    others = [c for c in raw.columns if c != "ping_id"]
    return (
        raw.groupBy("ping_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("copies"),
            (F.count_distinct(F.struct(*others)) == 1).alias("identical"),
        )
        .where(F.col("copies") > 1)
    )


def _lateness_seconds() -> F.Column:
    """Arrival minus event instant, in seconds with fractions."""
    return timeparse.instant_seconds(F.col("received_at")) - timeparse.utc_epoch_seconds(
        F.col("event_time"), UTC_OFFSET_HOURS
    )


def late_ping_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local date: valid rows, rows over an hour late, worst lateness, early rows."""
    typed = validate.typed_pings(tables.read_table(spark, tables_dir, "pings"))
    late = _lateness_seconds()
    return typed.groupBy("local_date").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count(F.when(late > 3600, 1)).cast("long").alias("late_rows"),
        F.max(late).alias("max_lateness"),
        F.count(F.when(late < 0, 1)).cast("long").alias("early_rows"),
    )


def heavy_subscribers(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` subscriber ids by valid rows (ties at the boundary kept), with share of all rows.

    Counts are aggregated first (partially, before the shuffle), then ranked
    with a salted top-k so no single task ranks every subscriber. The share's
    denominator is a scalar subquery, not a collected value.
    """
    typed = validate.typed_pings(tables.read_table(spark, tables_dir, "pings"))
    per_sub = typed.groupBy("subscriber_id").agg(F.count(F.lit(1)).alias("ping_rows"))
    total = per_sub.select(F.sum("ping_rows")).scalar()
    ranked = top_k_per_group(per_sub, [], "ping_rows", top)
    return ranked.select(
        "subscriber_id",
        F.col("ping_rows").cast("long"),
        (F.col("ping_rows") / total).alias("share"),
        "rank",
    )


def subscriber_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subscriber: rows, distinct pings, active hours and dates, first and last seen, unlocated rows.

    Rows are first reduced per subscriber-hour (copies of a ping share their
    hour, so distinct pings add up across hours); the second step then counts
    hours and dates over at most one row per subscriber-hour.
    """
    typed = validate.typed_pings(tables.read_table(spark, tables_dir, "pings"))
    unlocated = F.col("x").isNull() | F.col("y").isNull()
    hourly = typed.groupBy("subscriber_id", "hour_start").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ping_id").alias("pings"),
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        F.count(F.when(unlocated, 1)).alias("unlocated"),
    )
    return hourly.groupBy("subscriber_id").agg(
        F.sum("rows").cast("long").alias("ping_rows"),
        F.sum("pings").cast("long").alias("distinct_pings"),
        F.count(F.lit(1)).cast("long").alias("active_hours"),
        F.count_distinct(F.to_date("hour_start")).cast("long").alias("active_dates"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        F.sum("unlocated").cast("long").alias("unlocated_rows"),
    )


def hourly_ping_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local hour: valid rows, distinct pings, distinct subscribers and rows arriving late.

    A row is late when it arrives more than an hour after its local hour ends.
    Rows are first reduced per ping, in many small tasks, then per hour and
    subscriber (copies of a ping share both), so the hourly step needs no
    distinct count over raw rows.
    """
    typed = validate.typed_pings(tables.read_table(spark, tables_dir, "pings"))
    hour_end_utc = timeparse.utc_epoch_seconds(F.col("hour_start"), UTC_OFFSET_HOURS) + 3600
    late = timeparse.instant_seconds(F.col("received_at")) > hour_end_utc + 3600
    rows = typed.select("hour_start", "subscriber_id", "ping_id", late.alias("late"))
    per_subscriber = spread(rows, "hour_start", "subscriber_id", "ping_id").groupBy("hour_start", "subscriber_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ping_id").alias("pings"),
        F.count(F.when(F.col("late"), 1)).alias("late"),
    )
    return per_subscriber.groupBy("hour_start").agg(
        F.sum("rows").cast("long").alias("ping_rows"),
        F.sum("pings").cast("long").alias("distinct_pings"),
        F.count(F.lit(1)).cast("long").alias("subscribers"),
        F.sum("late").cast("long").alias("late_rows"),
    )


def ping_sorted_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid pings in one global order (subscriber, time, ping id) and return the written rows.

    ``orderBy`` range-partitions on the full sort key, so even a subscriber
    holding a large share of rows is split over many output files; part files
    are numbered in range order, so reading files in name order and each file
    in row order gives the global sequence.
    """
    out_dir = out_dir or tables.output_dir(spark, "sorted_pings", tables_dir)
    typed = validate.typed_pings(tables.read_table(spark, tables_dir, "pings"))
    ordered = typed.select("ping_id", "subscriber_id", "event_time", "x", "y").orderBy(
        "subscriber_id", "event_time", "ping_id"
    )
    ordered.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)
