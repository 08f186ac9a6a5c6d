"""Property tests on random inputs (values are made up by the generators)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mobiscope import schemas
from mobiscope.operators import validate
from mobiscope.operators.centre import mean_center
from mobiscope.operators.spatial_join import points_in_polygons
from mobiscope.plans import mobility

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

ping = st.tuples(
    st.integers(1, 3),  # subscriber
    st.integers(8, 9),  # hour
    st.integers(0, 59),  # minute
    st.integers(0, 59),  # second
    st.one_of(st.none(), st.integers(-50, 50)),  # x
    st.integers(-50, 50),  # y
)


def _typed(spark, pings):
    rows = [
        (i, f"S{s}", f"2024-01-01 {h:02d}:{m:02d}:{sec:02d}", None if x is None else float(x), float(y), dt.datetime(2024, 1, 1))
        for i, (s, h, m, sec, x, y) in enumerate(pings)
    ]
    raw = spark.createDataFrame(rows, schemas.PINGS)
    return validate.typed_pings(raw)


@SETTINGS
@given(st.lists(ping, min_size=1, max_size=60))
def test_centre_lies_in_bounding_box_of_located_pings(spark, pings):
    typed = _typed(spark, pings)
    boxes = (
        typed.where(F.col("x").isNotNull())
        .groupBy("subscriber_id", "hour_start")
        .agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))
    )
    centres = mean_center(typed).join(boxes, ["subscriber_id", "hour_start"], "left").collect()
    for r in centres:
        if r.x0 is None:
            assert r.x is None and r.y is None
        else:
            assert r.x0 - 1e-9 <= r.x <= r.x1 + 1e-9 and r.y0 - 1e-9 <= r.y <= r.y1 + 1e-9


def _inside_even_odd(rings, x, y):
    for ring in rings:
        for p, q in zip(ring, ring[1:]):
            cross = (q[0] - p[0]) * (y - p[1]) - (q[1] - p[1]) * (x - p[0])
            if cross == 0 and min(p[0], q[0]) <= x <= max(p[0], q[0]) and min(p[1], q[1]) <= y <= max(p[1], q[1]):
                return True
    odd = False
    for ring in rings:
        for p, q in zip(ring, ring[1:]):
            if (p[1] > y) != (q[1] > y) and x < p[0] + (y - p[1]) * (q[0] - p[0]) / (q[1] - p[1]):
                odd = not odd
    return odd


rect = st.tuples(st.integers(0, 8), st.integers(0, 8), st.integers(1, 6), st.integers(1, 6))


@SETTINGS
@given(
    st.lists(st.tuples(rect, st.booleans()), min_size=1, max_size=6),
    st.lists(st.tuples(st.integers(-1, 16), st.integers(-1, 16)), min_size=1, max_size=40),
    st.sampled_from([1.0, 2.5, 7.0]),
)
def test_point_in_polygon_matches_brute_force(spark, shapes, points, bin_size):
    zones = []
    polys = {}
    for gid, ((x, y, w, h), notch) in enumerate(shapes):
        outer = [(x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y)]
        rings = [outer]
        if notch and w > 2 and h > 2:
            rings.append([(x + 1, y + 1), (x + 2, y + 1), (x + 2, y + 2), (x + 1, y + 2), (x + 1, y + 1)])
        polys[gid] = rings
        zones.append((gid, [[{"x": float(a), "y": float(b)} for a, b in r] for r in rings]))
    zdf = spark.createDataFrame(zones, schemas.ZONES)
    pdf = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(points)], "id int, x double, y double")
    got = {(r.id, r.grid_id) for r in points_in_polygons(pdf, zdf, bin_size=bin_size).collect()}
    want = {(i, g) for i, (a, b) in enumerate(points) for g, rings in polys.items() if _inside_even_odd(rings, a, b)}
    assert got == want


def test_presence_counts_sum_to_zone_matches(spark, sf001):
    matches = mobility.located_zone_matches(spark, sf001)
    total = mobility.subscriber_mobility(matches).agg(F.sum("device_hours")).first()[0]
    assert total == matches.count()
