"""Edge cases of each operator, on small rows built here (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from mobiscope import schemas
from mobiscope.functions import bands, geometry, scoring, timeparse
from mobiscope.operators import validate
from mobiscope.operators.centre import mean_center, standard_distance
from mobiscope.operators.dwell import ping_dwell
from mobiscope.operators.spatial_join import nearest_polygon, points_in_polygons
from mobiscope.plans import mobility

RECEIVED = dt.datetime(2024, 1, 1, 0, 0, 0)


def square(x0, y0, x1, y1):
    return [[{"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1}, {"x": x0, "y": y1}, {"x": x0, "y": y0}]]


def ring(*pts):
    return [{"x": float(x), "y": float(y)} for x, y in pts]


def pings_df(spark, rows):
    """rows: (ping_id, subscriber_id, date_time, x, y)."""
    data = [(p, s, t, x, y, RECEIVED) for p, s, t, x, y in rows]
    return spark.createDataFrame(data, schemas.PINGS)


def typed(spark, rows):
    return validate.typed_pings(pings_df(spark, rows)).withColumn("row_key", F.monotonically_increasing_id())


def test_time_parsing_rejects_malformed_and_accepts_padded(spark):
    cases = {
        "2024-01-01 08:00:00": dt.datetime(2024, 1, 1, 8),
        "  2024-01-01 08:00:00 ": dt.datetime(2024, 1, 1, 8),
        "\t2024-01-01 08:00:00\n": dt.datetime(2024, 1, 1, 8),
        "junk": None,
        "": None,
        "N/A": None,
        "2024-02-30 05:00:00": None,
        "0000-00-00 00:00:00": None,
        "2024-01-01 24:00:00": None,
        "2024-01-01 23:59:60": None,
        "2024-01-01T08:00:00": None,
        "2024-01-01 08:00:00.123": None,
        "2024-01-01 8:00:00": None,
        "log line 2024-01-01 08:00:00 tail": None,
        "2024-02-29 01:02:03": dt.datetime(2024, 2, 29, 1, 2, 3),
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = dict(df.select("s", timeparse.parse_local_time(F.col("s")).alias("t")).collect())
    assert got == cases


def test_rejection_reasons_in_rule_order(spark):
    raw = pings_df(
        spark,
        [
            (1, None, None, 0.0, 0.0),
            (2, "S", None, 0.0, 0.0),
            (3, "S", "junk", None, None),
            (4, "S", "2024-02-30 05:00:00", 0.0, 0.0),
            (5, "S", "2024-01-01 05:00:00", None, None),
        ],
    )
    got = {r.ping_id: r.reason for r in validate.rejected_pings(raw).collect()}
    assert got == {1: "null_id", 2: "null_time", 3: "bad_time", 4: "bad_time"}


def test_hour_bucket_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        t = typed(spark, [(1, "S", "2024-03-10 02:30:00", 1.0, 1.0)]).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert t.hour_start == dt.datetime(2024, 3, 10, 2, 0)
    assert t.hour == 2 and t.sec == 1800


def test_dwell_never_crosses_an_hour(spark):
    rows = typed(spark, [(1, "S", "2024-01-01 08:59:59", 1.0, 1.0), (2, "S", "2024-01-01 09:00:00", 1.0, 1.0)])
    assert sorted(r.dwell for r in ping_dwell(rows).collect()) == [0, 0]


def test_dwell_ties_in_one_second_go_to_the_last_ping_id(spark):
    rows = typed(
        spark,
        [
            (2, "S", "2024-01-01 08:00:00", 1.0, 1.0),
            (1, "S", "2024-01-01 08:00:00", 1.0, 1.0),
            (3, "S", "2024-01-01 08:01:00", 1.0, 1.0),
        ],
    )
    got = {r.ping_id: r.dwell for r in ping_dwell(rows).collect()}
    assert got == {1: 0, 2: 60, 3: 0}


def test_dwell_repeated_copies_share_one_gap(spark):
    rows = typed(
        spark,
        [
            (7, "S", "2024-01-01 08:00:00", 1.0, 1.0),
            (7, "S", "2024-01-01 08:00:00", 1.0, 1.0),
            (8, "S", "2024-01-01 08:00:30", 1.0, 1.0),
        ],
    )
    got = sorted((r.ping_id, r.dwell) for r in ping_dwell(rows).collect())
    assert got == [(7, 0), (7, 30), (8, 0)]


def test_dwell_sums_to_span_of_each_hour(spark):
    import random

    rnd = random.Random(3)
    rows = []
    for i in range(300):
        sub = f"S{rnd.randint(1, 4)}"
        minute, second = rnd.randint(0, 59), rnd.randint(0, 59)
        rows.append((i, sub, f"2024-01-01 {rnd.randint(8, 9):02d}:{minute:02d}:{second:02d}", 1.0, 2.0))
    out = ping_dwell(typed(spark, rows))
    check = out.groupBy("subscriber_id", "hour_start").agg(
        F.sum("dwell").alias("total"),
        (F.max(F.unix_micros(F.col("event_time").cast("timestamp"))) - F.min(F.unix_micros(F.col("event_time").cast("timestamp"))))
        .alias("span_us"),
    )
    for r in check.collect():
        assert r.total * 1_000_000 == r.span_us


WORKED_PINGS = [
    (1, "S1", "2024-01-01 08:00:00", 100.0, 100.0),
    (2, "S1", "2024-01-01 08:10:00", 500.0, 500.0),
    (3, "S1", "2024-01-01 08:40:00", 1900.0, 900.0),
    (4, "S1", "2024-01-01 09:05:00", 200.0, 200.0),
    (5, "S2", "2024-01-01 08:00:00", 1000.0, 500.0),
    (6, "S2", "2024-01-01 08:15:00", 1500.0, 500.0),
    (7, "S2", "2024-01-01 05:59:59", 1500.0, 500.0),
    (8, "S3", "2024-01-01 21:00:00", 5000.0, 5000.0),
    (9, "S3", "junk", 100.0, 100.0),
]


def test_worked_example_locations(spark):
    loc = mobility.subscriber_location(typed(spark, WORKED_PINGS))
    got = {(r.subscriber_id, r.hour): (r.x, r.y, r.total_dwell) for r in loc.collect()}
    assert got == {
        ("S1", 8): (400.0, 400.0, 2400),
        ("S1", 9): (200.0, 200.0, 0),
        ("S2", 8): (1000.0, 500.0, 900),
        ("S2", 5): (1500.0, 500.0, 0),
        ("S3", 21): (5000.0, 5000.0, 0),
    }


def test_worked_example_mobility_and_index(spark):
    zones = spark.createDataFrame([(1, square(0.0, 0.0, 1000.0, 1000.0)), (2, square(1000.0, 0.0, 2000.0, 1000.0))], schemas.ZONES)
    demand = spark.createDataFrame(
        [
            (1, 0.8, 0.5, 0.5, "food", "High-High", "A", "B", "C", "D", 1e6, 4000.0, square(0.0, 0.0, 1000.0, 1000.0)),
            (2, 0.5, 0.5, 0.5, "shop", None, "A", "B", "C", "E", 1e6, 4000.0, square(1000.0, 0.0, 2000.0, 1000.0)),
        ],
        schemas.DEMAND_GRID,
    )
    loc = mobility.subscriber_location(typed(spark, WORKED_PINGS))
    mob = mobility.subscriber_mobility(mobility.zone_matches(loc, zones))
    got = {(r.grid_id, r.hour_class): (r.device_hours, r.relative_value, r.start_date_time_utc, r.end_date_time_utc) for r in mob.collect()}
    assert got == {
        (1, "Working"): (3, 1, dt.datetime(2024, 1, 1, 1), dt.datetime(2024, 1, 1, 10)),
        (2, "Home_1"): (1, 1, dt.datetime(2023, 12, 31, 17), dt.datetime(2023, 12, 31, 22)),
        (2, "Working"): (1, 1, dt.datetime(2024, 1, 1, 1), dt.datetime(2024, 1, 1, 10)),
    }
    idx = mobility.attractiveness_index(mob, demand)
    scored = {(r.grid_id, r.hour_class): (r.norm_devices, r.attractiveness, r.attractiveness_class) for r in idx.collect()}
    assert scored == {
        (1, "Working"): (1.0, 0.885, "Very High"),
        (2, "Home_1"): (0.0, 0.25, "Moderate"),
        (2, "Working"): (0.0, 0.25, "Moderate"),
    }


def test_zero_weight_hours_are_dropped_on_request(spark):
    one = typed(spark, [(1, "S", "2024-01-01 08:00:00", 3.0, 4.0)])
    assert mean_center(one, on_zero_weight="drop").count() == 0
    assert mean_center(one, on_zero_weight="mean").first().x == 3.0


def test_unlocated_pings_count_but_do_not_move_the_centre(spark):
    rows = typed(
        spark,
        [(1, "S", "2024-01-01 08:00:00", None, None), (2, "S", "2024-01-01 08:00:10", 10.0, 20.0)],
    )
    r = mean_center(rows).first()
    assert (r.x, r.y, r.ping_count, r.total_dwell) == (10.0, 20.0, 2, 0)
    nothing = typed(spark, [(1, "S", "2024-01-01 08:00:00", None, None)])
    r = mean_center(nothing).first()
    assert r.x is None and r.ping_count == 1


def test_ids_with_underscores_and_spaces_are_kept(spark):
    rows = typed(spark, [(1, "a_b ", "2024-01-01 08:00:00", 1.0, 1.0), (2, "a_b", "2024-01-01 08:00:00", 1.0, 1.0)])
    assert sorted(r.subscriber_id for r in mobility.subscriber_location(rows).collect()) == ["a_b", "a_b "]


def test_standard_distance_of_single_and_weighted_groups(spark):
    rows = typed(
        spark,
        [
            (1, "A", "2024-01-01 08:00:00", 0.0, 0.0),
            (2, "A", "2024-01-01 08:00:30", 10.0, 0.0),
            (3, "A", "2024-01-01 08:01:00", 99.0, 99.0),
            (4, "B", "2024-01-01 08:00:00", 5.0, 5.0),
        ],
    )
    got = {r.subscriber_id: r for r in standard_distance(rows).collect()}
    assert got["B"].standard_distance == 0.0
    # Weights 30 and 30 on (0,0) and (10,0), the last ping has weight 0.
    assert got["A"].x == 5.0 and math.isclose(got["A"].standard_distance, 5.0)


L_SHAPE = [ring((0, 0), (10, 0), (10, 4), (4, 4), (4, 10), (0, 10), (0, 0)), ring((1, 1), (3, 1), (3, 3), (1, 3), (1, 1))]


@pytest.mark.parametrize("bin_size", [1.0, 3.0, 1000.0])
def test_point_in_concave_polygon_with_hole(spark, bin_size):
    zones = spark.createDataFrame([(1, L_SHAPE)], schemas.ZONES)
    pts = [(8, 2), (1, 2), (10, 4), (2, 4), (4, 7), (8, 8), (2, 2), (-1, 4)]
    points = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)], "id int, x double, y double")
    got = {r.id for r in points_in_polygons(points, zones, bin_size=bin_size).collect()}
    assert got == {0, 1, 2, 3, 4}
    outside = {r.id for r in points_in_polygons(points, zones, bin_size=bin_size, how="left_anti").collect()}
    assert outside == {5, 6, 7}


def test_corner_shared_by_four_cells_matches_each(spark):
    cells = [(i * 2 + j, square(1000.0 * i, 1000.0 * j, 1000.0 * (i + 1), 1000.0 * (j + 1))) for i in range(2) for j in range(2)]
    zones = spark.createDataFrame(cells + [(9, None)], schemas.ZONES)
    points = spark.createDataFrame([(1, 1000.0, 1000.0), (2, None, 5.0)], "id int, x double, y double")
    got = sorted(r.grid_id for r in points_in_polygons(points, zones).collect())
    assert got == [0, 1, 2, 3]


def test_nearest_polygon_by_boundary_distance(spark):
    zones = spark.createDataFrame([(5, square(0.0, 0.0, 10.0, 10.0)), (3, square(20.0, 0.0, 30.0, 10.0))], schemas.ZONES)
    points = spark.createDataFrame(
        [(1, 15.0, 5.0), (2, 13.0, 5.0), (3, 5000.0, 5.0)], "id int, x double, y double"
    )
    got = {r.id: (r.grid_id, r.distance) for r in nearest_polygon(points, zones, ["id"], max_distance=2000.0).collect()}
    assert got == {1: (3, 5.0), 2: (5, 3.0), 3: (None, None)}


def test_nearest_polygon_sends_no_layer_through_the_driver(spark):
    corners = [(0.0, 0.0), (0.0, 9.0), (9.0, 9.0), (9.0, 0.0), (0.0, 0.0)]
    ring = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in corners])
    zones = spark.range(3).select(F.col("id").alias("grid_id"), F.array(ring).alias("geometry"))
    points = spark.range(3).select("id", (F.col("id") + 12.0).alias("x"), (F.col("id") * 0.5).alias("y"))
    near = nearest_polygon(points, zones, ["id"])
    assert "BroadcastHashJoin [_bx" not in near._jdf.queryExecution().executedPlan().toString()
    assert {(r.id, r.grid_id, r.distance) for r in near.collect()} == {(i, 0, 3.0 + i) for i in range(3)}


def test_region_area_centroid_with_hole_and_islands(spark):
    two_parts = square(0.0, 0.0, 2.0, 2.0) + square(10.0, 0.0, 12.0, 2.0)
    df = spark.createDataFrame([(1, L_SHAPE), (2, two_parts), (3, None), (4, [])], schemas.ZONES)
    got = {r.grid_id: r.m for r in df.select("grid_id", geometry.region_area_centroid(F.col("geometry")).alias("m")).collect()}
    assert got[1].area == 60.0
    # L shape 64 with centroid moments minus the hole (area 4 at (2, 2)).
    assert math.isclose(got[1].cx, (40 * 5 + 24 * 2 - 4 * 2) / 60)
    assert (got[2].area, got[2].cx, got[2].cy) == (8.0, 6.0, 1.0)
    assert got[3] is None
    assert got[4].area == 0.0 and got[4].cx is None


@pytest.mark.parametrize(
    "hour,band",
    [(0, "Home_1"), (5, "Home_1"), (6, "Commute_1"), (7, "Commute_1"), (8, "Working"), (17, "Working"), (18, "Commute_2"), (20, "Commute_2"), (21, "Home_2"), (23, "Home_2")],
)
def test_hour_bands(spark, hour, band):
    assert spark.range(1).select(bands.band_name(F.lit(hour))).first()[0] == band


def test_rank_ties_leave_gaps(spark):
    rows = [(1, dt.date(2024, 1, 1), h) for h, n in (("Home_1", 2), ("Working", 2), ("Home_2", 5)) for _ in range(n)]
    matches = spark.createDataFrame(
        [(g, d, {"Home_1": 1, "Working": 9, "Home_2": 22}[b]) for g, d, b in rows], "grid_id bigint, local_date date, hour int"
    )
    got = {r.hour_class: r.relative_value for r in mobility.subscriber_mobility(matches).collect()}
    assert got == {"Home_1": 1, "Working": 1, "Home_2": 3}


def test_score_rounding_and_classes(spark):
    df = spark.createDataFrame(
        [(0.2494,), (0.2495,), (0.5,), (0.75,), (None,), (float("nan"),)], "norm_devices double"
    ).select(
        "norm_devices",
        F.lit(0.0).alias("poi_norm"),
        F.lit(0.0).alias("builtup_norm"),
        F.lit(0.0).alias("road_norm"),
    )
    weights = {"norm_devices": 1.0, "poi_norm": 0.45, "builtup_norm": 0.03, "road_norm": 0.02}
    scored = df.select(scoring.weighted_index(weights).alias("s")).select("s", scoring.classify_breaks(F.col("s")).alias("c"))
    got = [(r.s, r.c) for r in scored.collect()]
    assert got == [(0.249, "Low"), (0.25, "Moderate"), (0.5, "High"), (0.75, "Very High"), (None, None), (None, None)]


def test_heavily_repeated_ping_and_hot_second(spark):
    # Made-up feed: one ping delivered 3,000 times, 500 distinct pings in one second, then one more ping.
    rows = [(1, "P", "2024-01-01 10:00:00", 10.0, 10.0)] * 3000
    rows += [(100 + i, "P", "2024-01-01 10:00:05", float(i % 7), 1.0) for i in range(500)]
    rows += [(9999, "P", "2024-01-01 10:00:45", 99.0, 99.0)]
    t = typed(spark, rows)
    dwell = ping_dwell(t)
    assert dwell.count() == len(rows)
    positive = sorted(r.dwell for r in dwell.where("dwell > 0").collect())
    assert positive == [5, 40]
    r = mean_center(t).first()
    # Weights: 5 s on (10, 10); 40 s on the last ping of second 5 (ping 599: x = 499 % 7 = 2).
    assert r.total_dwell == 45 and r.ping_count == 3501
    assert math.isclose(r.x, (5 * 10 + 40 * 2) / 45) and math.isclose(r.y, (5 * 10 + 40 * 1) / 45)


def test_rectangle_detection(spark):
    shapes = {
        1: square(0.0, 0.0, 2.0, 1.0),
        2: L_SHAPE,
        3: square(0.0, 0.0, 4.0, 4.0) + square(1.0, 1.0, 2.0, 2.0),
        4: [ring((0, 0), (1, 1), (2, 0), (1, -1), (0, 0))],
        5: [ring((0, 0), (2, 0), (2, 0), (0, 0), (0, 0))],
        6: [ring((0, 0), (1, 0), (2, 0), (2, 1), (0, 1), (0, 0))],
        7: None,
        8: [],
    }
    df = spark.createDataFrame(list(shapes.items()), schemas.ZONES)
    got = {r.grid_id: r.rect for r in df.select("grid_id", geometry.is_rectangle(F.col("geometry")).alias("rect")).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: False, 6: False, 7: False, 8: False}
