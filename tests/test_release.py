"""Protected counts, the map layer and new sites."""

from __future__ import annotations

import random
import re

from mobiscope.plans import mobility, release
from mobiscope.schemas import POLYGON


def test_no_released_row_has_too_few_subscribers(spark, odd):
    shown = release.presence_public_release(spark, odd, minimum=3).collect()
    assert shown and min(r["subscribers"] for r in shown) >= 3
    everything = release.presence_public_release(spark, odd, minimum=1).collect()
    presence = mobility.run_subscriber_mobility(spark, odd).collect()
    key = ("grid_id", "local_date", "hour_class", "device_hours")
    assert {tuple(r[c] for c in key) for r in everything} == {tuple(r[c] for c in key) for r in presence}
    assert {r["pooled_zones"] for r in everything} == {0}


def box(x0, y0, x1, y1):
    return [(float(x), float(y)) for x, y in ((x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0))]


def rings_of(wkt):
    """The parts of a shape in well-known text, each with its rings, the outline first."""
    parts = re.findall(r"\((\([^()]*\)(?:, \([^()]*\))*)\)", wkt)
    return [
        [[tuple(map(float, p.split())) for p in ring.split(", ")] for ring in re.findall(r"\(([^()]*)\)", part)] for part in parts
    ]


def test_islands_in_lakes_become_parts(spark):
    nested = [box(0, 0, 90, 90), box(10, 10, 80, 80), box(20, 20, 70, 70), box(30, 30, 40, 40), box(0, 100, 9, 109)]
    shapes = [(1, nested), (2, nested[::-1]), (3, [box(0.1, 0, 1e8, 1)]), (4, None), (5, []), (6, [box(0, 0, 9, 9), box(0, 0, 3, 3)])]
    layer = release.with_outlines_and_holes(spark.createDataFrame(shapes, f"grid_id long, geometry {POLYGON.simpleString()}"))
    found = {r["grid_id"]: r for r in layer.collect()}
    for i in (1, 2):
        parts = rings_of(found[i]["wkt"])
        assert (found[i]["parts"], found[i]["holes"]) == (3, 2) and found[i]["wkt"].startswith("MULTIPOLYGON (((")
        assert sorted(parts) == sorted([[nested[0], nested[1]], [nested[2], nested[3]], [nested[4]]])
    assert found[3]["wkt"].startswith("POLYGON ((") and rings_of(found[3]["wkt"]) == [[shapes[2][1][0]]]
    assert tuple(found[4])[1:] == (None, None, None) and tuple(found[5])[1:3] == (0, 0)
    assert (found[6]["parts"], found[6]["holes"]) == (1, 1)


def test_map_layer_covers_all_zones(spark, odd):
    layer = release.presence_map_layer(spark, odd).collect()
    zones = {r["grid_id"]: r["geometry"] for r in spark.read.parquet(f"{odd}/zones.parquet").collect()}
    presence = mobility.run_subscriber_mobility(spark, odd).groupBy().sum("device_hours").first()[0]
    assert {r["grid_id"] for r in layer} == set(zones) and sum(r["device_hours"] for r in layer) == presence
    for r in layer:
        if r["wkt"]:
            points = [p for part in rings_of(r["wkt"]) for ring in part for p in ring]
            assert sorted(points) == sorted((p["x"], p["y"]) for ring in zones[r["grid_id"]] for p in ring)


def test_sites_match_plain_greedy_search(spark):
    rng = random.Random(31)
    cells = [(i, rng.randint(0, 12) * 1000.0, rng.randint(0, 12) * 1000.0, rng.randint(1, 9)) for i in range(80)]
    left, expected = {c[0]: c for c in cells}, []
    total = sum(c[3] for c in cells)
    for rank in range(1, 8):
        served = {
            s[0]: [c for c in left.values() if (c[1] - s[1]) ** 2 + (c[2] - s[2]) ** 2 <= 1500**2] for s in cells
        }
        best = min(served, key=lambda s: (-sum(c[3] for c in served[s]), s))
        gain = sum(c[3] for c in served[best])
        done = gain + (expected[-1][5] if expected else 0)
        expected.append((rank, best, len(served[best]), gain, done / total, done))
        for c in served[best]:
            del left[c[0]]
    found = release.greedy_coverage(spark.createDataFrame(cells, "grid_id long, x double, y double, device_hours long"), 7, 1500.0)
    assert [tuple(r) for r in found.orderBy("site_rank").collect()] == [e[:5] for e in expected]
    one = release.greedy_coverage(spark.createDataFrame(cells[:1], "grid_id long, x double, y double, device_hours long"), 7, 1500.0)
    assert [r["served_share"] for r in one.collect()] == [1.0]
