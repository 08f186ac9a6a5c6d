"""The mobility job: where subscribers are each hour, how busy each zone is, and how attractive.

Stages, each a function from DataFrames to a DataFrame:

1. :func:`subscriber_location` - one dwell-weighted mean centre per
   subscriber and local clock hour, from valid pings.
2. :func:`zone_matches` - every (hourly location, zone) pair where the zone
   polygon contains the location.
3. :func:`subscriber_mobility` - subscriber-hours per zone, local date and
   time-of-day band, with band labels, UTC band bounds and a within-day rank.
4. :func:`attractiveness_index` - presence normalised over the whole run and
   combined with the demand factors of each cell into a score and class.

:func:`run_mobility_job` runs all four on one read of the inputs, publishes
the location table and the index table, and records row counts per stage.
The ``run_*`` functions read the input tables from a folder and are what a
scheduler or the command line calls.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from mobiscope import schemas
from mobiscope.config import DEFAULT_BIN_SIZE
from mobiscope.functions import bands as bandfn
from mobiscope.functions import scoring
from mobiscope.operators import validate
from mobiscope.operators.centre import mean_center
from mobiscope.operators.normalize import min_max_normalize
from mobiscope.operators.spatial_join import points_in_polygons
from mobiscope.sources import tables

LOCATION_COLUMNS = [f.name for f in schemas.SUBSCRIBER_LOCATION.fields]
INDEX_COLUMNS = [
    "admin_1",
    "admin_2",
    "admin_3",
    "admin_4",
    "grid_id",
    "local_date",
    "hour_class",
    "datetime_class",
    "start_date_time_utc",
    "end_date_time_utc",
    "device_hours",
    "relative_value",
    "poi_category",
    "norm_devices",
    "attractiveness",
    "attractiveness_class",
    "area",
    "perimeter",
    "geometry",
]


# ---------------------------------------------------------------- DataFrame stages


def subscriber_location(typed: DataFrame) -> DataFrame:
    """Hourly subscriber positions from typed valid pings (see :func:`mean_center`)."""
    return mean_center(typed, on_zero_weight="mean").select(*LOCATION_COLUMNS)


def zone_matches(locations: DataFrame, zones: DataFrame, bin_size: float = DEFAULT_BIN_SIZE) -> DataFrame:
    """Hourly locations with coordinates, paired with every zone containing them."""
    return points_in_polygons(locations, zones.select("grid_id", "geometry"), ["grid_id"], bin_size=bin_size)



def subscriber_mobility(matches: DataFrame) -> DataFrame:
    """Subscriber-hours per zone, local date and band, ranked within each zone-day.

    ``device_hours`` counts matched hourly locations (a subscriber seen in
    three hours of a band counts three). ``relative_value`` ranks bands of a
    zone-day by ascending ``device_hours``; ties share a rank and the next rank
    skips. Band bounds are the local first and last hour of the band shifted
    to UTC.
    """
    return ranked_presence(presence_counts(matches))


def presence_counts(matches: DataFrame) -> DataFrame:
    """Subscriber-hours as ``device_hours`` per zone, local date and ``band``."""
    return (
        matches.select("grid_id", "local_date", bandfn.band_of_hour(F.col("hour")).alias("band"))
        .groupBy("grid_id", "local_date", "band")
        .agg(F.count(F.lit(1)).alias("device_hours"))
    )


def ranked_presence(counts: DataFrame) -> DataFrame:
    """Presence counts with the band's labels and bounds and its rank within the zone's day."""
    w = Window.partitionBy("grid_id", "local_date").orderBy("device_hours")
    return counts.select(
        "grid_id",
        "local_date",
        F.col("band.hour_class").alias("hour_class"),
        F.col("band.datetime_class").alias("datetime_class"),
        bandfn.band_bound_utc(F.col("local_date"), F.col("band.first_hour")).alias("start_date_time_utc"),
        bandfn.band_bound_utc(F.col("local_date"), F.col("band.last_hour")).alias("end_date_time_utc"),
        F.col("device_hours").cast("long").alias("device_hours"),
        F.rank().over(w).cast("int").alias("relative_value"),
    )


def attractiveness_index(mobility: DataFrame, demand: DataFrame) -> DataFrame:
    """Score each (cell, date, band) row by presence and the cell's demand factors.

    Rows join every demand row of their cell (cells without one drop out).
    ``norm_devices`` is min-max normalised ``device_hours`` over all joined
    rows; the score weights presence and the three demand factors, and is
    classed by fixed breaks (see :mod:`mobiscope.config`).
    """
    joined = mobility.join(
        demand.select(
            "grid_id",
            "admin_1",
            "admin_2",
            "admin_3",
            "admin_4",
            "poi_norm",
            "builtup_norm",
            "road_norm",
            "poi_category",
            "area",
            "perimeter",
            "geometry",
        ),
        "grid_id",
    )
    normed = min_max_normalize(joined, ["device_hours"], prefix="_norm_").withColumnRenamed(
        "_norm_device_hours", "norm_devices"
    )
    scored = normed.withColumn("attractiveness", scoring.weighted_index())
    return scored.withColumn(
        "attractiveness_class", scoring.classify_breaks(F.col("attractiveness"))
    ).select(*INDEX_COLUMNS)


# ---------------------------------------------------------------- table-level runs


def typed_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid pings of the ``pings`` table in ``tables_dir``, repeats included."""
    return validate.typed_pings(tables.read_table(spark, tables_dir, "pings"))


def run_subscriber_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly dwell-weighted subscriber positions from the ping table (not published)."""
    return subscriber_location(typed_pings(spark, tables_dir))


def publish_subscriber_location(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compute hourly locations and publish them, partitioned by local date.

    Invalid rows are dropped and counted while the table is written (raw,
    valid and invalid counts go to ``location_counts.json`` beside it). The
    table is the one the mobility job publishes, so either may refresh it.
    Returns the published rows.
    """
    out_dir = out_dir or tables.output_dir(spark, "mobility", tables_dir)
    raw = tables.read_table(spark, tables_dir, "pings")
    obs = Observation("location_input")
    raw = raw.observe(obs, F.count(F.lit(1)).alias("raw_pings"))
    typed = validate.typed_pings(raw)
    valid_obs = Observation("location_valid")
    typed = typed.observe(valid_obs, F.count(F.lit(1)).alias("valid_pings"))
    path = f"{out_dir}/subscriber_location"
    tables.write_layer(subscriber_location(typed), path, partition_by=["local_date"])
    raw_count = int(obs.get["raw_pings"])
    valid_count = int(valid_obs.get["valid_pings"])
    counts = {"raw_pings": raw_count, "valid_pings": valid_count, "invalid_pings": raw_count - valid_count}
    spark.createDataFrame([(json.dumps(counts, sort_keys=True),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(f"{out_dir}/location_counts.json")
    return tables.read_layer(spark, path, schemas.SUBSCRIBER_LOCATION).select(*LOCATION_COLUMNS)


def given_or_computed_locations(
    spark: SparkSession, tables_dir: str, locations: DataFrame | None = None
) -> DataFrame:
    """``locations`` when given (a published location table), else hourly locations from the raw pings."""
    return locations if locations is not None else run_subscriber_location(spark, tables_dir)


def located_zone_matches(
    spark: SparkSession, tables_dir: str, locations: DataFrame | None = None
) -> DataFrame:
    """Hourly locations matched to zones, from the tables in ``tables_dir``.

    ``locations`` may be a published location table to start from instead of
    the raw pings (as may every report built on hourly locations).
    """
    locations = given_or_computed_locations(spark, tables_dir, locations)
    return zone_matches(locations, tables.read_table(spark, tables_dir, "zones"))


def run_subscriber_mobility(
    spark: SparkSession, tables_dir: str, locations: DataFrame | None = None
) -> DataFrame:
    """Subscriber-hours per zone, local date and band, with band labels, UTC bounds and within-day rank."""
    return subscriber_mobility(located_zone_matches(spark, tables_dir, locations))


def run_attractiveness_index(
    spark: SparkSession, tables_dir: str, locations: DataFrame | None = None
) -> DataFrame:
    """Attractiveness index from the input tables.

    The index normalises presence over all rows, so its input is read twice;
    the aggregated mobility rows (far fewer than pings) are checkpointed to
    the shared checkpoint folder first, so the ping work runs once and the
    range is taken over stored rows.
    """
    tables.shared_dir(spark)
    demand = tables.read_table(spark, tables_dir, "demand_grid")
    mobility = run_subscriber_mobility(spark, tables_dir, locations).checkpoint()
    return attractiveness_index(mobility, demand)


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count at each stage of the mobility job, six rows, zeros included.

    Raw and valid pings are counted in one pass over the ping table; the
    hourly locations are checkpointed once, so the later stages (which work
    on far fewer rows) do not repeat the ping work for each count.
    """
    tables.shared_dir(spark)
    raw = tables.read_table(spark, tables_dir, "pings")
    parsed = validate.with_parsed_time(raw)
    feed = parsed.agg(
        F.count(F.lit(1)).cast("long").alias("raw_pings"),
        F.count(F.when(F.col("reason").isNull(), 1)).cast("long").alias("valid_pings"),
    )
    locations = subscriber_location(validate.typed_pings(raw)).checkpoint()
    matches = zone_matches(locations, tables.read_table(spark, tables_dir, "zones"))
    mobility = subscriber_mobility(matches).checkpoint()
    index = attractiveness_index(mobility, tables.read_table(spark, tables_dir, "demand_grid"))
    counts = feed.select(
        F.explode(
            F.array(
                F.struct(F.lit("raw_pings").alias("stage"), F.col("raw_pings").alias("row_count")),
                F.struct(F.lit("valid_pings").alias("stage"), F.col("valid_pings").alias("row_count")),
            )
        ).alias("s")
    ).select("s.stage", "s.row_count")
    for name, df in (
        ("subscriber_hours", locations),
        ("zone_matches", matches),
        ("mobility_rows", mobility),
        ("index_rows", index),
    ):
        one = df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("stage"), "row_count"
        )
        counts = counts.unionByName(one)
    return counts


def run_mobility_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    bin_size: float = DEFAULT_BIN_SIZE,
) -> DataFrame:
    """Run the whole mobility job and publish its tables under ``out_dir``.

    Publishes ``subscriber_location`` (partitioned by ``local_date``) and
    ``attractiveness_index``, and writes ``stage_counts.json`` with the row
    counts of raw pings, valid pings, subscriber-hours, zone matches and joined
    rows, observed while the tables are written (no extra pass). The later
    stages read the published location table back, so the dwell and centre
    work is done once and the lineage is cut. Every write replaces its target,
    so a run stopped at any point and started again leaves the tables of one
    clean run. Returns the published index rows.
    """
    out_dir = out_dir or tables.output_dir(spark, "mobility", tables_dir)
    raw = tables.read_table(spark, tables_dir, "pings")
    zones = tables.read_table(spark, tables_dir, "zones")
    demand = tables.read_table(spark, tables_dir, "demand_grid")

    raw_obs = Observation("raw")
    raw = raw.observe(raw_obs, F.count(F.lit(1)).alias("raw_pings"))
    typed = validate.typed_pings(raw)
    valid_obs = Observation("valid")
    typed = typed.observe(valid_obs, F.count(F.lit(1)).alias("valid_pings"))
    location_path = f"{out_dir}/subscriber_location"
    tables.write_layer(subscriber_location(typed), location_path, partition_by=["local_date"])

    locations = tables.read_layer(spark, location_path, schemas.SUBSCRIBER_LOCATION)
    hours_obs = Observation("hours")
    locations = locations.observe(hours_obs, F.count(F.lit(1)).alias("subscriber_hours"))
    matches = zone_matches(locations, zones, bin_size)
    match_obs = Observation("matches")
    matches = matches.observe(match_obs, F.count(F.lit(1)).alias("zone_matches"))
    index = attractiveness_index(subscriber_mobility(matches), demand)
    joined_obs = Observation("joined")
    index = index.observe(joined_obs, F.count(F.lit(1)).alias("joined_rows"))
    index_path = f"{out_dir}/attractiveness_index"
    tables.write_layer(index, index_path)

    counts = {}
    for obs in (raw_obs, valid_obs, hours_obs, match_obs, joined_obs):
        counts.update({k: int(v) for k, v in obs.get.items()})
    spark.createDataFrame([(json.dumps(counts, sort_keys=True),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(f"{out_dir}/stage_counts.json")
    return spark.read.parquet(index_path).select(*INDEX_COLUMNS)


def run_subscriber_location_for_date(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_date: str | None = None
) -> DataFrame:
    """Recompute the location table's partition for one local date and replace only it.

    All valid pings of ``run_date`` count, wherever they sit in the ping table
    (late arrivals included); the date filter is applied before the dwell
    work, so only that date's pings are shuffled. Only the date's own partition
    folder is overwritten: other dates stay, running twice leaves one copy, and
    a date without valid pings ends up empty.
    Without ``run_date`` the latest local date holding valid pings is used.
    Returns the rows written for the date.
    """
    out_dir = out_dir or tables.output_dir(spark, "mobility", tables_dir)
    typed = validate.typed_pings(tables.read_table(spark, tables_dir, "pings"))
    if run_date is None:
        latest = typed.agg(F.max("local_date")).first()[0]
        if latest is None:
            return spark.createDataFrame([], schemas.SUBSCRIBER_LOCATION)
        run_date = latest.isoformat()
    run_date = dt.date.fromisoformat(str(run_date)).isoformat()
    day = F.lit(run_date).cast("date")
    # A valid time of the date contains the date's text, so rows of other
    # dates are dropped before any parsing; the typed filter stays exact.
    raw = tables.read_table(spark, tables_dir, "pings").where(F.col("date_time").contains(run_date))
    rows = subscriber_location(validate.typed_pings(raw).where(F.col("local_date") == day))
    location_path = f"{out_dir}/subscriber_location"
    tables.write_layer(rows.drop("local_date"), f"{location_path}/local_date={run_date}")
    written = tables.read_layer(spark, location_path, schemas.SUBSCRIBER_LOCATION)
    return written.where(F.col("local_date") == day).select(*LOCATION_COLUMNS)
