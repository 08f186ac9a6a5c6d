"""Cells of large outlines give the same matches as testing every edge."""

from __future__ import annotations

import math
import random

import pytest

from mobiscope.operators.spatial_join import points_in_polygons, polygon_cells
from mobiscope.schemas import POLYGON


def ragged_ring(rng, cx, cy, radius, points, whole):
    angles = sorted(rng.uniform(0, 2 * math.pi) for _ in range(points))
    ring = []
    for a in angles:
        r = radius * rng.uniform(0.7, 1.3)
        x, y = cx + r * math.cos(a), cy + r * math.sin(a)
        ring.append((float(round(x)), float(round(y))) if whole else (x, y))
    return ring + ring[:1]


def made_up_polygons(rng):
    """Ragged outlines with holes and islands, some with corners and sides on bin borders."""
    for i in range(12):
        cx, cy, whole = rng.uniform(-40, 40), rng.uniform(-40, 40), i % 2 == 0
        yield i, [ragged_ring(rng, cx, cy, r, n, whole) for r, n in ((40, 60), (18, 9), (6, 5))]
    yield 20, [[(-30.0, -20.0), (30.0, -20.0), (30.0, 20.0), (-30.0, 20.0), (-30.0, -20.0)]]
    yield 21, [[(0.0, 0.0), (10.0, 0.0), (20.0, 10.0), (20.0, 30.0), (0.0, 30.0), (0.0, 0.0)], [(5.0, 10.0), (10.0, 10.0), (10.0, 20.0), (5.0, 10.0)]]
    yield 22, None
    yield 23, []


@pytest.mark.parametrize("bin_size", [3.0, 10.0, 1000.0])
def test_cells_match_all_edges(spark, bin_size):
    rng = random.Random(17)
    polygons = spark.createDataFrame(list(made_up_polygons(rng)), f"grid_id long, geometry {POLYGON.simpleString()}")
    spots = [(float(x), float(y)) for x in range(-60, 61, 3) for y in range(-60, 61, 3)]
    spots += [(float(x), float(y)) for x in range(-30, 31, 10) for y in range(-20, 31, 5)]
    spots += [(rng.uniform(-60, 60), rng.uniform(-60, 60)) for _ in range(2000)]
    points = spark.createDataFrame([(i, *s) for i, s in enumerate(spots)] + [(-1, None, 1.0)], "n long, x double, y double")
    by_edges = points_in_polygons(points, polygons, bin_size=1000.0).select("n", "grid_id").collect()
    by_cells = points_in_polygons(points, polygons, bin_size=bin_size, index="cells").select("n", "grid_id").collect()
    assert sorted(by_cells) == sorted(by_edges) and len(by_cells) > 5000
    left = points_in_polygons(points, polygons, bin_size=bin_size, index="cells", how="left_anti").select("n").collect()
    assert {r["n"] for r in left} == set(range(len(spots))) - {r["n"] for r in by_edges}


def test_a_province_outline_needs_few_edges_per_cell(spark):
    rng = random.Random(18)
    n = 50_000
    ring = [
        (50_000 * math.cos(2 * math.pi * i / n) + rng.uniform(-40, 40), 50_000 * math.sin(2 * math.pi * i / n) + rng.uniform(-40, 40))
        for i in range(n)
    ]
    province = spark.createDataFrame([(1, [ring + ring[:1]])], f"grid_id long, geometry {POLYGON.simpleString()}")
    cells = polygon_cells(province, ["grid_id"]).selectExpr("size(_edges) as edges").collect()
    assert 7500 < len(cells) < 8700
    assert max(r["edges"] for r in cells) < 1000 and sum(r["edges"] for r in cells) < 3 * n
