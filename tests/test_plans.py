"""Plan shape and invariance: the physical plans stay JVM-side and distributed, and results do not
depend on partitioning, session time zone or spatial bin size."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mobiscope.catalog import JOBS
from mobiscope.operators import validate
from mobiscope.operators.spatial_join import points_in_polygons
from mobiscope.plans import mobility, territories
from mobiscope.sources import tables
from tests.compare import normalise
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_location_aggregates_partially_before_the_shuffle(spark, smallest):
    plan = _plan(mobility.run_subscriber_location(spark, smallest))
    assert "SortAggregate" not in plan
    # Partial aggregation sits below the first hash exchange on subscriber-hour-second.
    assert plan.count("HashAggregate") >= 3


def test_spatial_join_is_an_equi_join_on_bins(spark, smallest):
    plan = _plan(mobility.located_zone_matches(spark, smallest))
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    assert "_pbx" in plan and "_bx" in plan


def test_results_do_not_depend_on_partitions_or_time_zone(spark, sf001):
    base = normalise(mobility.run_subscriber_mobility(spark, sf001).collect())
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = normalise(mobility.run_subscriber_mobility(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_zone)
    assert base == other


@pytest.mark.parametrize("bin_size", [250.0, 4000.0])
def test_zone_matches_do_not_depend_on_bin_size(spark, odd, bin_size):
    pings = validate.typed_pings(tables.read_table(spark, odd, "pings")).select("ping_id", "x", "y")
    zones = tables.read_table(spark, odd, "zones")
    base = normalise(points_in_polygons(pings, zones).collect())
    assert normalise(points_in_polygons(pings, zones, bin_size=bin_size).collect()) == base


def test_standard_distance_is_exact_at_large_coordinates(spark):
    from pyspark.sql import functions as F

    from mobiscope.operators.centre import standard_distance

    spots = {"copies": [(690000.1, 9310000.3)] * 5, "spread": [(690000.1, 9310000.3), (690003.1, 9310004.3)]}
    rows = [(i, who, "2026-03-02 08:00:00", x, y) for who, at in spots.items() for i, (x, y) in enumerate(at)]
    pings = spark.createDataFrame(rows, "ping_id long, subscriber_id string, at string, x double, y double")
    typed = pings.withColumn("event_time", F.to_timestamp_ntz("at")).withColumn(
        "hour_start", F.date_trunc("hour", "event_time").cast("timestamp_ntz")
    )
    typed = typed.withColumn("sec", F.second("event_time"))
    found = {r["subscriber_id"]: r["standard_distance"] for r in standard_distance(typed).collect()}
    assert abs(found["copies"]) < 1e-6
    assert abs(found["spread"] - 2.5) < 1e-6


def test_hourly_volume_groups_pings_in_tasks_that_are_not_merged(spark, smallest):
    assert "REPARTITION_BY_NUM" in _plan(JOBS["hourly_ping_volume"](spark, smallest))


def test_trips_place_and_order_pings_in_tasks_that_are_not_merged(spark, smallest):
    typed = validate.typed_pings(tables.read_table(spark, smallest, "pings"))
    layer = tables.read_table(spark, smallest, "territories")
    assert "REPARTITION_BY_NUM" in _plan(territories.territory_of_positions(typed, layer))
    feed = typed.withColumn("territory_id", F.lit(1).cast("long"))
    assert _plan(territories.territory_trips(feed)).count("REPARTITION_BY_NUM") >= 2
