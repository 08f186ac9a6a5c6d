"""Reports over hourly locations, zone presence and the attractiveness index.

Every report here that starts from hourly locations accepts ``locations=``, a
published location table (see the mobility job), to start from instead of the
raw pings, so a week's reports need one pass over the pings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobiscope.config import BANDS
from mobiscope.functions import bands as bandfn
from mobiscope.functions import geometry as geo
from mobiscope.functions import scoring
from mobiscope.operators.centre import weighted_mean_center
from mobiscope.operators.ranking import top_k_per_group
from mobiscope.operators.spatial_join import nearest_polygon, points_in_polygons
from mobiscope.plans import mobility as mob
from mobiscope.sources import tables


def zones_missing_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones whose cell has no demand row (so they drop out of the index), and whether they have a shape."""
    zones = tables.read_table(spark, tables_dir, "zones")
    demand = tables.read_table(spark, tables_dir, "demand_grid").select("grid_id")
    return zones.join(demand, "grid_id", "left_anti").select(
        "grid_id", F.col("geometry").isNotNull().alias("has_geometry")
    )


def zone_dwell_weighted_presence(
    spark: SparkSession, tables_dir: str, locations: DataFrame | None = None
) -> DataFrame:
    """Presence per zone, date and band by dwell seconds, beside the plain count of subscriber-hours.

    Both are ranked within each zone-day in ascending order; ties share a rank.
    """
    sums = (
        mob.located_zone_matches(spark, tables_dir, locations)
        .groupBy("grid_id", "local_date", bandfn.band_of_hour(F.col("hour"))["hour_class"].alias("hour_class"))
        .agg(
            F.count(F.lit(1)).alias("device_hours"),
            F.coalesce(F.sum("total_dwell"), F.lit(0)).cast("long").alias("dwell_seconds"),
        )
    )
    zone_day = Window.partitionBy("grid_id", "local_date")
    return sums.select(
        "grid_id",
        "local_date",
        "hour_class",
        "device_hours",
        F.rank().over(zone_day.orderBy("device_hours")).cast("int").alias("relative_value"),
        "dwell_seconds",
        F.rank().over(zone_day.orderBy("dwell_seconds")).cast("int").alias("dwell_relative_value"),
        (F.col("dwell_seconds") / F.col("device_hours")).alias("mean_dwell"),
    )


def regency_presence_centres(
    spark: SparkSession, tables_dir: str, locations: DataFrame | None = None
) -> DataFrame:
    """The presence-weighted centre of each regency and time-of-day band.

    Each zone's subscriber-hours weigh at the zone's centroid. A zone counts
    once for every regency that its demand rows name.
    """
    centroid = geo.region_area_centroid(F.col("geometry"))
    zones = (
        tables.read_table(spark, tables_dir, "zones")
        .select("grid_id", centroid["cx"].alias("x"), centroid["cy"].alias("y"))
        .where(F.col("x").isNotNull())
        .groupBy("grid_id")
        .agg(F.min(F.struct("x", "y")).alias("centroid"))
        .select("grid_id", "centroid.*")
    )
    regencies = tables.read_table(spark, tables_dir, "demand_grid").select("grid_id", "admin_2").distinct()
    placed = mob.run_subscriber_mobility(spark, tables_dir, locations).join(zones, "grid_id").join(regencies, "grid_id")
    return weighted_mean_center(placed, ["admin_2", "hour_class"], "device_hours")


def outside_locations(
    spark: SparkSession, tables_dir: str, locations: DataFrame | None = None
) -> DataFrame:
    """Hourly locations with coordinates that no zone contains (one anti-join)."""
    locations = mob.given_or_computed_locations(spark, tables_dir, locations)
    zones = tables.read_table(spark, tables_dir, "zones").select("grid_id", "geometry")
    return points_in_polygons(locations, zones, ["grid_id"], how="left_anti")


def locations_outside_zones(
    spark: SparkSession, tables_dir: str, locations: DataFrame | None = None
) -> DataFrame:
    """Hourly locations lost to the mobility counts because no zone contains them."""
    return outside_locations(spark, tables_dir, locations).select("subscriber_id", "hour_start", "x", "y")


def nearest_zone_for_outside(
    spark: SparkSession, tables_dir: str, max_distance: float = 2000.0, locations: DataFrame | None = None
) -> DataFrame:
    """For each outside location, the zone with the nearest boundary within ``max_distance``."""
    outside = outside_locations(spark, tables_dir, locations)
    zones = tables.read_table(spark, tables_dir, "zones").select("grid_id", "geometry")
    return nearest_polygon(outside, zones, ["subscriber_id", "hour_start"], "grid_id", max_distance)


def band_rate_per_hour(
    spark: SparkSession, tables_dir: str, locations: DataFrame | None = None
) -> DataFrame:
    """Presence per zone, date and band divided by the band's length in hours."""
    m = mob.run_subscriber_mobility(spark, tables_dir, locations)
    hours = bandfn.band_hours(F.col("hour_class"))
    return m.select(
        "grid_id",
        "local_date",
        "hour_class",
        "device_hours",
        hours.cast("int").alias("band_hours"),
        (F.col("device_hours") / hours).alias("rate"),
    )


def attractiveness_by_poi_category(
    spark: SparkSession, tables_dir: str, locations: DataFrame | None = None
) -> DataFrame:
    """Index rows, mean score and presence per dominant POI category and band."""
    idx = mob.run_attractiveness_index(spark, tables_dir, locations)
    return idx.groupBy("poi_category", "hour_class").agg(
        F.count(F.lit(1)).cast("long").alias("index_rows"),
        F.avg("attractiveness").alias("mean_score"),
        F.sum("device_hours").cast("long").alias("device_hours"),
    )


def weekday_weekend_presence(
    spark: SparkSession, tables_dir: str, locations: DataFrame | None = None
) -> DataFrame:
    """Average daily presence per zone on weekdays and on weekend days."""
    m = mob.run_subscriber_mobility(spark, tables_dir, locations)
    # dayofweek: 1 = Sunday, 7 = Saturday.
    day_type = F.when(F.dayofweek("local_date").isin(1, 7), "weekend").otherwise("weekday")
    return (
        m.groupBy("grid_id", day_type.alias("day_type"))
        .agg(
            F.sum("device_hours").cast("long").alias("device_hours"),
            F.count_distinct("local_date").cast("long").alias("dates"),
        )
        .withColumn("per_date", F.col("device_hours") / F.col("dates"))
    )


def cell_band_pivot(
    spark: SparkSession, tables_dir: str, locations: DataFrame | None = None
) -> DataFrame:
    """Presence per zone and date with one column per band (0 where the band has no row) and a total."""
    m = mob.run_subscriber_mobility(spark, tables_dir, locations)
    cols = [
        F.coalesce(F.sum(F.when(F.col("hour_class") == b.name, F.col("device_hours"))), F.lit(0))
        .cast("long")
        .alias(b.name.lower())
        for b in BANDS
    ]
    out = m.groupBy("grid_id", "local_date").agg(*cols)
    total = None
    for b in BANDS:
        total = F.col(b.name.lower()) if total is None else total + F.col(b.name.lower())
    return out.withColumn("total", total)


def admin_attractiveness_rollup(
    spark: SparkSession, tables_dir: str, locations: DataFrame | None = None
) -> DataFrame:
    """Index totals rolled up province > regency > district > all, one row per group per level."""
    idx = mob.run_attractiveness_index(spark, tables_dir, locations)
    level = (
        (1 - F.grouping("admin_1")) + (1 - F.grouping("admin_2")) + (1 - F.grouping("admin_3"))
    ).cast("int")
    return idx.rollup("admin_1", "admin_2", "admin_3").agg(
        level.alias("level"),
        F.count(F.lit(1)).cast("long").alias("index_rows"),
        F.avg("attractiveness").alias("mean_score"),
        F.max("attractiveness").alias("max_score"),
        F.count(F.when(F.col("attractiveness_class") == "Very High", 1)).cast("long").alias("very_high_rows"),
    ).select("level", "admin_1", "admin_2", "admin_3", "index_rows", "mean_score", "max_score", "very_high_rows")


def attractiveness_class_counts(
    spark: SparkSession, tables_dir: str, locations: DataFrame | None = None
) -> DataFrame:
    """Index rows per regency and band in each attractiveness class, and unscored rows."""
    idx = mob.run_attractiveness_index(spark, tables_dir, locations)
    cls = F.col("attractiveness_class")
    return idx.groupBy("admin_2", "hour_class").agg(
        F.count(F.when(cls == "Low", 1)).cast("long").alias("low"),
        F.count(F.when(cls == "Moderate", 1)).cast("long").alias("moderate"),
        F.count(F.when(cls == "High", 1)).cast("long").alias("high"),
        F.count(F.when(cls == "Very High", 1)).cast("long").alias("very_high"),
        F.count(F.when(cls.isNull(), 1)).cast("long").alias("unscored"),
    )


def top_attractive_cells(
    spark: SparkSession, tables_dir: str, top: int = 10, locations: DataFrame | None = None
) -> DataFrame:
    """The ``top`` highest-scoring index rows per province and band, ties at the boundary kept."""
    idx = mob.run_attractiveness_index(spark, tables_dir, locations).where(F.col("attractiveness").isNotNull())
    slim = idx.select("admin_1", "hour_class", "grid_id", "local_date", "admin_4", "attractiveness")
    ranked = top_k_per_group(slim, ["admin_1", "hour_class"], "attractiveness", top)
    return ranked.select("admin_1", "hour_class", "grid_id", "local_date", "admin_4", "attractiveness", "rank")


def busiest_band_per_cell(
    spark: SparkSession, tables_dir: str, locations: DataFrame | None = None
) -> DataFrame:
    """The band(s) with the most presence for each zone and date; ties each give a row."""
    m = mob.run_subscriber_mobility(spark, tables_dir, locations)
    w = Window.partitionBy("grid_id", "local_date")
    return (
        m.withColumn("_max", F.max("device_hours").over(w))
        .where(F.col("device_hours") == F.col("_max"))
        .select("grid_id", "local_date", "hour_class", "device_hours")
    )


def band_share_per_cell(
    spark: SparkSession, tables_dir: str, locations: DataFrame | None = None
) -> DataFrame:
    """Share of each zone's weekly presence falling in each band."""
    m = mob.run_subscriber_mobility(spark, tables_dir, locations)
    per_band = m.groupBy("grid_id", "hour_class").agg(F.sum("device_hours").cast("long").alias("device_hours"))
    w = Window.partitionBy("grid_id")
    return per_band.withColumn("share", F.col("device_hours") / F.sum("device_hours").over(w))


def presence_day_change(
    spark: SparkSession, tables_dir: str, locations: DataFrame | None = None
) -> DataFrame:
    """Each zone band's presence against its previous date with presence."""
    m = mob.run_subscriber_mobility(spark, tables_dir, locations)
    w = Window.partitionBy("grid_id", "hour_class").orderBy("local_date")
    return m.select(
        "grid_id",
        "local_date",
        "hour_class",
        "device_hours",
        F.lag("local_date").over(w).alias("previous_date"),
        F.lag("device_hours").over(w).alias("previous_device_hours"),
    ).withColumn("change", F.col("device_hours") - F.col("previous_device_hours"))


def zone_hour_of_day_profile(
    spark: SparkSession, tables_dir: str, locations: DataFrame | None = None
) -> DataFrame:
    """Matched hourly locations per zone and hour of day over the week, and active dates."""
    matches = mob.located_zone_matches(spark, tables_dir, locations)
    return matches.groupBy("grid_id", "hour").agg(
        F.count(F.lit(1)).cast("long").alias("device_hours"),
        F.count_distinct("local_date").cast("long").alias("active_dates"),
    )


def subscriber_zone_visits(
    spark: SparkSession, tables_dir: str, locations: DataFrame | None = None
) -> DataFrame:
    """Per subscriber and zone: hours located there, first and last such hour."""
    matches = mob.located_zone_matches(spark, tables_dir, locations)
    return matches.groupBy("subscriber_id", "grid_id").agg(
        F.count(F.lit(1)).cast("long").alias("hours"),
        F.min("hour_start").alias("first_hour"),
        F.max("hour_start").alias("last_hour"),
    )


def attractiveness_preview(
    spark: SparkSession, tables_dir: str, rows: int = 20, locations: DataFrame | None = None
) -> DataFrame:
    """The first ``rows`` index rows by cell, date and band, without geometry (a quick look at a run)."""
    idx = mob.run_attractiveness_index(spark, tables_dir, locations).drop("geometry")
    return idx.orderBy("grid_id", "local_date", "hour_class").limit(rows)


def attractiveness_weekly(
    spark: SparkSession, tables_dir: str, locations: DataFrame | None = None
) -> DataFrame:
    """Weekly attractiveness per cell and band: the map layer planners read.

    Over the index rows of each ``(grid_id, hour_class)``: dates with a row,
    total presence, mean and best score, and the class of the mean score
    (same breaks as the daily class).
    """
    idx = mob.run_attractiveness_index(spark, tables_dir, locations)
    weekly = idx.groupBy("grid_id", "hour_class").agg(
        F.count_distinct("local_date").cast("long").alias("dates"),
        F.sum("device_hours").cast("long").alias("device_hours"),
        F.avg("attractiveness").alias("mean_score"),
        F.max("attractiveness").alias("max_score"),
    )
    return weekly.withColumn("weekly_class", scoring.classify_breaks(F.col("mean_score")))
