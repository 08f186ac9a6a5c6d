"""Per-subscriber mobility: home and work zones, flows, gyration, moves and path length.

All start from the hourly locations of the mobility job
(:func:`mobiscope.plans.mobility.subscriber_location`); each accepts
``locations=``, a published location table, to start from instead of the raw
pings. Windows here are keyed
by subscriber and local date, so each holds at most 24 rows whatever the
data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobiscope.plans import mobility as mob
from mobiscope.sources import tables

NIGHT_HOURS = (0, 1, 2, 3, 4, 5, 21, 22, 23)
WORK_HOURS = tuple(range(8, 18))


def _located(
    spark: SparkSession, tables_dir: str, locations: DataFrame | None = None
) -> DataFrame:
    return mob.given_or_computed_locations(spark, tables_dir, locations).where(F.col("x").isNotNull() & F.col("y").isNotNull())


def _favourite_zone(
    spark: SparkSession,
    tables_dir: str,
    hours: tuple[int, ...],
    zone_col: str,
    count_col: str,
    total_col: str,
    locations: DataFrame | None = None,
) -> DataFrame:
    locations = _located(spark, tables_dir, locations).where(F.col("hour").isin(*hours))
    zones = tables.read_table(spark, tables_dir, "zones")
    per_zone = (
        mob.zone_matches(locations, zones)
        .groupBy("subscriber_id", "grid_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Highest count first, then the smallest grid_id.
    best = per_zone.groupBy("subscriber_id").agg(F.max(F.struct("n", (-F.col("grid_id")).alias("neg"))).alias("b"))
    totals = locations.groupBy("subscriber_id").agg(F.count(F.lit(1)).cast("long").alias(total_col))
    return best.join(totals, "subscriber_id").select(
        "subscriber_id",
        (-F.col("b.neg")).alias(zone_col),
        F.col("b.n").cast("long").alias(count_col),
        total_col,
    )


def subscriber_home_zone(
    spark: SparkSession, tables_dir: str, locations: DataFrame | None = None
) -> DataFrame:
    """Zone holding most of each subscriber's night-time hourly locations (hours 0-5 and 21-23)."""
    return _favourite_zone(spark, tables_dir, NIGHT_HOURS, "home_grid_id", "home_hours", "night_hours", locations)


def subscriber_work_zone(
    spark: SparkSession, tables_dir: str, locations: DataFrame | None = None
) -> DataFrame:
    """Zone holding most of each subscriber's working-hours locations (hours 8-17)."""
    return _favourite_zone(spark, tables_dir, WORK_HOURS, "work_grid_id", "work_hours", "day_hours", locations)


def home_work_flows(
    spark: SparkSession, tables_dir: str, locations: DataFrame | None = None
) -> DataFrame:
    """Subscribers per (home zone, work zone) pair, for subscribers with both.

    Home and work zones are those of the two reports above, both found from one
    match of locations with zones.
    """
    used = _located(spark, tables_dir, locations).where(F.col("hour").isin(*NIGHT_HOURS, *WORK_HOURS))
    per_zone = (
        mob.zone_matches(used, tables.read_table(spark, tables_dir, "zones"))
        .groupBy("subscriber_id", "grid_id")
        .agg(
            F.count_if(F.col("hour").isin(*NIGHT_HOURS)).alias("home"),
            F.count_if(F.col("hour").isin(*WORK_HOURS)).alias("work"),
        )
    )

    def favourite(hours: str) -> F.Column:
        return F.max(F.when(F.col(hours) > 0, F.struct(hours, (-F.col("grid_id")).alias("neg"))))

    return (
        per_zone.groupBy("subscriber_id")
        .agg(favourite("home").alias("home"), favourite("work").alias("work"))
        .where(F.col("home").isNotNull() & F.col("work").isNotNull())
        .groupBy((-F.col("home.neg")).alias("home_grid_id"), (-F.col("work.neg")).alias("work_grid_id"))
        .agg(F.count(F.lit(1)).cast("long").alias("subscribers"))
    )


def subscriber_daily_gyration(
    spark: SparkSession, tables_dir: str, locations: DataFrame | None = None
) -> DataFrame:
    """Radius of gyration of each subscriber's hourly locations per local date (two-pass)."""
    loc = _located(spark, tables_dir, locations)
    w = Window.partitionBy("subscriber_id", "local_date")
    centred = loc.select(
        "subscriber_id",
        "local_date",
        "x",
        "y",
        F.avg("x").over(w).alias("cx"),
        F.avg("y").over(w).alias("cy"),
    )
    return centred.groupBy("subscriber_id", "local_date").agg(
        F.count(F.lit(1)).cast("long").alias("n_hours"),
        F.first("cx").alias("cx"),
        F.first("cy").alias("cy"),
        F.sqrt(F.avg((F.col("x") - F.col("cx")) ** 2 + (F.col("y") - F.col("cy")) ** 2)).alias("radius"),
    )


def zone_transitions(
    spark: SparkSession, tables_dir: str, locations: DataFrame | None = None
) -> DataFrame:
    """Moves between zones from one local hour to the next, with distinct subscribers.

    A location's zone is the smallest containing grid_id. Consecutive hours
    are paired by an equi-join on (subscriber, hour + 1), so no window has to
    hold a subscriber's whole history.
    """
    loc = _located(spark, tables_dir, locations)
    zoned = (
        mob.zone_matches(loc, tables.read_table(spark, tables_dir, "zones"))
        .groupBy("subscriber_id", "hour_start")
        .agg(F.min("grid_id").alias("grid_id"))
    )
    a = zoned.select(
        "subscriber_id",
        F.timestamp_add("HOUR", F.lit(1), F.col("hour_start")).alias("next_hour"),
        F.col("grid_id").alias("from_grid_id"),
    )
    b = zoned.select("subscriber_id", F.col("hour_start").alias("next_hour"), F.col("grid_id").alias("to_grid_id"))
    return (
        a.join(b, ["subscriber_id", "next_hour"])
        .where(F.col("from_grid_id") != F.col("to_grid_id"))
        .groupBy("from_grid_id", "to_grid_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("moves"),
            F.count_distinct("subscriber_id").cast("long").alias("subscribers"),
        )
    )


def subscriber_daily_path_length(
    spark: SparkSession, tables_dir: str, locations: DataFrame | None = None
) -> DataFrame:
    """Distance along each subscriber's hourly locations per local date, in time order."""
    loc = _located(spark, tables_dir, locations)
    w = Window.partitionBy("subscriber_id", "local_date").orderBy("hour_start")
    step = F.sqrt((F.col("x") - F.lag("x").over(w)) ** 2 + (F.col("y") - F.lag("y").over(w)) ** 2)
    return (
        loc.withColumn("_step", step)
        .groupBy("subscriber_id", "local_date")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_points"),
            F.coalesce(F.sum("_step"), F.lit(0.0)).alias("path_length"),
        )
    )
