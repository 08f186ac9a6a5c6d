"""Pings by planning territory, and the trips between territories.

Territories are tens of kilometres wide with ragged borders, so pings are
placed through the cell index of :mod:`mobiscope.operators.spatial_join`.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from mobiscope.functions import bands as bandfn
from mobiscope.functions import timeparse
from mobiscope.operators import validate
from mobiscope.operators.overlay import cover_shares
from mobiscope.operators.spatial_join import points_in_polygons
from mobiscope.operators.spread import spread
from mobiscope.plans import coverage, mobility
from mobiscope.plans.signal import home_blank_spots
from mobiscope.sources import tables

FEED_COLUMNS = ["territory_id", "local_date", "ping_id", "subscriber_id", "event_time", "x", "y", "received_at"]
STAY_SECONDS = 1800
# A folder of the feed is written by up to so many tasks.
WRITERS_PER_FOLDER = 8


def territory_of_positions(positions: DataFrame, territories: DataFrame) -> DataFrame:
    """The smallest ``territory_id`` that holds each distinct ``x, y``; positions outside all territories have no row."""
    inside = points_in_polygons(spread(positions.select("x", "y"), "x", "y").distinct(), territories, ["territory_id"], index="cells")
    return inside.groupBy("x", "y").agg(F.min("territory_id").alias("territory_id"))


def pings_by_territory(typed: DataFrame, territories: DataFrame) -> DataFrame:
    """Every valid ping, repeats included, with its territory; null outside all of them and without a position.

    Positions are placed once each, however many pings share one.
    """
    placed = territory_of_positions(typed.where(~F.isnan("x") & ~F.isnan("y")), territories)
    return typed.join(placed, ["x", "y"], "left").select(*FEED_COLUMNS)


def run_regional_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish all valid pings in one folder per territory and local date, so that regional jobs read their part only.

    Each folder's rows are dealt over tasks by subscriber, so a busy territory
    is written by several. Counts of valid and invalid rows go to
    ``feed_counts.json`` beside the feed. Both writes replace their targets.
    """
    out_dir = out_dir or tables.output_dir(spark, "regional_feed", tables_dir)
    seen, kept = Observation("seen"), Observation("kept")
    raw = tables.read_table(spark, tables_dir, "pings").observe(seen, F.count(F.lit(1)).alias("rows"))
    typed = validate.typed_pings(raw).observe(kept, F.count(F.lit(1)).alias("rows"))
    tables.shared_dir(spark)
    typed = typed.select(*FEED_COLUMNS[1:]).checkpoint()
    feed = pings_by_territory(typed, tables.read_table(spark, tables_dir, "territories"))
    writer = F.pmod(F.xxhash64("subscriber_id"), F.lit(WRITERS_PER_FOLDER))
    feed = feed.repartition("territory_id", "local_date", writer)
    tables.write_layer(feed, f"{out_dir}/pings", partition_by=["territory_id", "local_date"])
    valid = int(kept.get["rows"])
    counts = json.dumps({"invalid_pings": int(seen.get["rows"]) - valid, "valid_pings": valid})
    spark.createDataFrame([(counts,)], "value string").coalesce(1).write.mode("overwrite").text(f"{out_dir}/feed_counts.json")
    return tables.read_layer(spark, f"{out_dir}/pings", feed.schema).select(*FEED_COLUMNS)


def territory_trips(feed: DataFrame, stay_seconds: int = STAY_SECONDS) -> DataFrame:
    """Trips between territories per date and band of departure.

    A subscriber's pings in one territory without one in another between them
    are a run; a run of at least ``stay_seconds`` is a stay. A trip leads from
    a stay to the very next one if that is in another territory, and lasts from
    the end of the one to the start of the other. Pings outside all territories
    are ignored and repeated ones change nothing.

    A second spent in one territory is one row before pings are brought together by
    subscriber, so a subscriber's window is bounded by the feed's time span.
    """
    second = ["subscriber_id", "event_time"]
    inside = feed.where(F.col("territory_id").isNotNull()).select(*second, "ping_id", "territory_id")
    inside = spread(inside, *second)
    seconds = inside.groupBy(*second).agg(F.min("territory_id").alias("territory_id"), F.max("territory_id").alias("other"))
    several = seconds.where(F.col("territory_id") != F.col("other")).select(*second)
    steps = (
        seconds.where(F.col("territory_id") == F.col("other"))
        .select(*second, F.lit(0).cast("long").alias("ping_id"), "territory_id")
        .unionByName(inside.join(several, second, "left_semi").distinct())
    )
    order = Window.partitionBy("subscriber_id").orderBy("event_time", "ping_id")
    moved = F.coalesce(F.col("territory_id") != F.lag("territory_id").over(order), F.lit(True))
    runs = spread(steps, "subscriber_id").withColumn("moved", moved.cast("long")).withColumn("run", F.sum("moved").over(order))
    stays = (
        runs.groupBy("subscriber_id", "run", "territory_id")
        .agg(F.min("event_time").alias("arrived"), F.max("event_time").alias("left"))
        .where(timeparse.local_seconds(F.col("left")) - timeparse.local_seconds(F.col("arrived")) >= stay_seconds)
    )
    following = Window.partitionBy("subscriber_id").orderBy("run")
    trips = stays.select(
        "subscriber_id",
        F.col("territory_id").alias("from_territory_id"),
        F.lead("territory_id").over(following).alias("to_territory_id"),
        F.to_date("left").alias("local_date"),
        bandfn.band_name(F.hour("left")).alias("hour_class"),
        (timeparse.local_seconds(F.lead("arrived").over(following)) - timeparse.local_seconds(F.col("left"))).alias("seconds"),
    ).where(F.col("from_territory_id") != F.col("to_territory_id"))
    return trips.groupBy("from_territory_id", "to_territory_id", "local_date", "hour_class").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("subscriber_id").alias("subscribers"),
        F.avg("seconds").alias("mean_seconds"),
    )


def run_territory_trips(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, feed: DataFrame | None = None
) -> DataFrame:
    """Publish the trips between territories, from the raw pings or a published regional ``feed``."""
    out_dir = out_dir or tables.output_dir(spark, "territory_trips", tables_dir)
    if feed is None:
        typed = validate.typed_pings(tables.read_table(spark, tables_dir, "pings"))
        feed = pings_by_territory(typed, tables.read_table(spark, tables_dir, "territories"))
    trips = territory_trips(feed)
    tables.write_layer(trips, out_dir)
    return tables.read_layer(spark, out_dir, trips.schema)


def territory_cell_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area that each territory and demand cell share, from 1 square metre on, and its share of either.

    With it, figures per grid cell can be summed for areas whose borders cut across cells.
    """
    tables.shared_dir(spark)
    outlines, cells = (tables.read_table(spark, tables_dir, name) for name in ("territories", "demand_grid"))
    shares = cover_shares(outlines, cells, "territory_id", "grid_id")
    return shares.withColumnsRenamed({"shape_share": "cell_share", "outline_share": "territory_share"})


def territory_scorecard(territories: DataFrame, shares: DataFrame, presence: DataFrame, scores: DataFrame, flagged: DataFrame) -> DataFrame:
    """Presence, mean attractiveness and blank-spot share of each territory, by its ``shares`` of the cells.

    ``presence`` and ``scores`` hold ``grid_id`` with ``device_hours`` and ``score``; ``flagged`` holds the
    ``grid_id`` of blank spots; each has one row per cell. Presence is split by the cell's share inside the
    territory, scores are weighted by area. A territory without cells has zeros, and null where there is nothing to average.
    """
    area = F.col("overlap_area")
    cells = (
        shares.join(presence.select("grid_id", "device_hours"), "grid_id", "left")
        .join(scores.select("grid_id", "score"), "grid_id", "left")
        .join(flagged.select("grid_id", F.lit(True).alias("flagged")), "grid_id", "left")
    )
    sums = cells.groupBy("territory_id").agg(
        F.count(F.lit(1)).alias("cells"),
        F.sum("territory_share").alias("covered_share"),
        F.sum(F.col("cell_share") * F.coalesce("device_hours", F.lit(0))).alias("device_hours"),
        (F.sum(area * F.col("score")) / F.sum(F.when(F.col("score").isNotNull(), area))).alias("mean_score"),
        (F.sum(F.when(F.col("flagged"), area).otherwise(0.0)) / F.sum(area)).alias("blank_share"),
    )
    nothing = {"cells": 0, "covered_share": 0.0, "device_hours": 0.0}
    return (
        territories.select("territory_id", "name")
        .join(sums, "territory_id", "left")
        .fillna(nothing)
        .select("territory_id", "name", "cells", "covered_share", "device_hours", "mean_score", "blank_share")
    )


def run_territory_scorecard(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, locations: DataFrame | None = None
) -> DataFrame:
    """Publish the overlaps of territories and cells, then the scorecard of each territory.

    Starts from the raw pings or from published subscriber ``locations``. Both tables are replaced as a whole,
    so a run after a stopped one leaves the same tables.
    """
    out_dir = out_dir or tables.output_dir(spark, "territory_scorecard", tables_dir)
    shares = territory_cell_shares(spark, tables_dir)
    tables.write_layer(shares, f"{out_dir}/cell_shares")
    shares = tables.read_layer(spark, f"{out_dir}/cell_shares", shares.schema)
    presence = mobility.run_subscriber_mobility(spark, tables_dir, locations).checkpoint()
    index = mobility.attractiveness_index(presence, tables.read_table(spark, tables_dir, "demand_grid"))
    card = territory_scorecard(
        tables.read_table(spark, tables_dir, "territories"),
        shares,
        presence.groupBy("grid_id").agg(F.sum("device_hours").alias("device_hours")),
        index.groupBy("grid_id").agg(F.avg("attractiveness").alias("score")),
        home_blank_spots(coverage.run_blank_spot_status(spark, tables_dir)).select("grid_id").distinct(),
    )
    tables.write_layer(card, f"{out_dir}/scorecard")
    return tables.read_layer(spark, f"{out_dir}/scorecard", card.schema)
