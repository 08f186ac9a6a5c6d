"""Declared schemas of the input layers and published tables.

Inputs are always read with these schemas, never inferred, so a malformed
file fails at the scan instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
# A polygon is a list of closed rings; a point is inside when it is inside an
# odd number of rings, so holes and multi-part shapes need no extra type.
POLYGON = T.ArrayType(T.ArrayType(POINT))

_ADMIN = [T.StructField(f"admin_{i}", T.StringType()) for i in range(1, 5)]

PINGS = T.StructType(
    [
        T.StructField("ping_id", T.LongType()),
        T.StructField("subscriber_id", T.StringType()),
        T.StructField("date_time", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

ZONES = T.StructType([T.StructField("grid_id", T.LongType()), T.StructField("geometry", POLYGON)])

DEMAND_GRID = T.StructType(
    [
        T.StructField("grid_id", T.LongType()),
        T.StructField("poi_norm", T.DoubleType()),
        T.StructField("builtup_norm", T.DoubleType()),
        T.StructField("road_norm", T.DoubleType()),
        T.StructField("poi_category", T.StringType()),
        T.StructField("demand_cluster", T.StringType()),
        *_ADMIN,
        T.StructField("area", T.DoubleType()),
        T.StructField("perimeter", T.DoubleType()),
        T.StructField("geometry", POLYGON),
    ]
)

SIGNAL_MEAN = T.StructType(
    [
        T.StructField("feature_id", T.LongType()),
        T.StructField("grid_id", T.LongType()),
        *_ADMIN,
        T.StructField("source", T.StringType()),
        T.StructField("mean_dbm", T.DoubleType()),
        T.StructField("mean_category", T.StringType()),
        T.StructField("mean_label", T.StringType()),
        T.StructField("geometry", POLYGON),
    ]
)

SIGNAL_WEIGHTED = T.StructType(
    [
        T.StructField("feature_id", T.LongType()),
        T.StructField("grid_id", T.LongType()),
        *_ADMIN,
        T.StructField("operator", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("weighted_dbm", T.DoubleType()),
        T.StructField("weighted_category", T.StringType()),
        T.StructField("weighted_label", T.StringType()),
        T.StructField("geometry", POLYGON),
    ]
)

# One layout for both signal layers.
COVERAGE = T.StructType(
    [
        T.StructField("feature_id", T.LongType()),
        T.StructField("grid_id", T.LongType()),
        *_ADMIN,
        T.StructField("operator", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("signal_dbm", T.DoubleType()),
        T.StructField("signal_category", T.StringType()),
        T.StructField("signal_label", T.StringType()),
        T.StructField("geometry", POLYGON),
    ]
)

# Typed pings as published by the ingest job.
TYPED_PINGS = T.StructType(
    [
        T.StructField("ping_id", T.LongType()),
        T.StructField("subscriber_id", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("local_date", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SUBSCRIBER_LOCATION = T.StructType(
    [
        T.StructField("subscriber_id", T.StringType()),
        T.StructField("local_date", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("ping_count", T.LongType()),
        T.StructField("total_dwell", T.LongType()),
    ]
)

SUBSCRIBER_MOBILITY = T.StructType(
    [
        T.StructField("grid_id", T.LongType()),
        T.StructField("local_date", T.DateType()),
        T.StructField("hour_class", T.StringType()),
        T.StructField("datetime_class", T.StringType()),
        T.StructField("start_date_time_utc", T.TimestampNTZType()),
        T.StructField("end_date_time_utc", T.TimestampNTZType()),
        T.StructField("device_hours", T.LongType()),
        T.StructField("relative_value", T.IntegerType()),
    ]
)

# Input tables by name.
COVERAGE_HISTORY = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("published_on", T.DateType()),
        T.StructField("grid_id", T.LongType()),
        T.StructField("operator", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("sample_count", T.LongType()),
        T.StructField("signal_dbm", T.DoubleType()),
        T.StructField("signal_category", T.StringType()),
    ]
)

DEMAND_FACTORS = T.StructType(
    [
        T.StructField("grid_id", T.LongType()),
        T.StructField(
            "poi_counts",
            T.ArrayType(T.StructType([T.StructField("category", T.StringType()), T.StructField("pois", T.LongType())])),
        ),
        T.StructField("builtup_distance", T.DoubleType()),
        T.StructField("road_distance", T.DoubleType()),
        T.StructField("geometry", POLYGON),
    ]
)

TERRITORIES = T.StructType(
    [
        T.StructField("territory_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("geometry", POLYGON),
    ]
)

INPUTS = {
    "coverage_history": COVERAGE_HISTORY,
    "demand_factors": DEMAND_FACTORS,
    "territories": TERRITORIES,
    "pings": PINGS,
    "zones": ZONES,
    "demand_grid": DEMAND_GRID,
    "signal_mean": SIGNAL_MEAN,
    "signal_weighted": SIGNAL_WEIGHTED,
}
