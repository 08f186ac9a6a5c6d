"""Shared areas of polygon layers against counted unit squares and worked cases."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from mobiscope.operators.overlay import cover_shares
from mobiscope.plans import territories

POLYGON = "array<array<struct<x:double,y:double>>>"


def ring(*points):
    return [(float(x), float(y)) for x, y in (*points, points[0])]


def box(x0, y0, x1, y1):
    return ring((x0, y0), (x1, y0), (x1, y1), (x0, y1))


def shares(spark, outlines, shapes):
    big = spark.createDataFrame(outlines, f"t long, geometry {POLYGON}")
    small = spark.createDataFrame(shapes, f"g long, geometry {POLYGON}")
    return {(r["t"], r["g"]): tuple(r)[2:] for r in cover_shares(big, small, "t", "g", bin_size=10.0).collect()}


def test_equals_counted_squares(spark):
    rng = random.Random(3)

    def boxes(n, size):
        corners = [(rng.randint(-20, 20), rng.randint(-20, 20)) for _ in range(n)]
        return [(x, y, x + rng.randint(1, size), y + rng.randint(1, size)) for x, y in corners]

    def squares(rings):
        return {(x, y) for x in range(-20, 60) for y in range(-20, 60) if sum(a <= x < c and b <= y < d for a, b, c, d in rings) % 2}

    outlines = {t: boxes(rng.randint(1, 5), 38) for t in range(8)}
    # Several rows may describe one shape.
    shapes = [(g, boxes(rng.randint(1, 3), 15)) for g in [*range(25), 3, 3, 4]]
    covered = {}
    for g, rings in shapes:
        covered[g] = covered.get(g, set()) | squares(rings)
    found = shares(
        spark,
        [(t, [box(*b) for b in rings]) for t, rings in outlines.items()] + [(99, None)],
        [(g, [box(*b)[:: rng.choice([1, -1])] for b in rings]) for g, rings in shapes] + [(98, None)],
    )
    expected = {}
    for t, rings in outlines.items():
        inside = squares(rings)
        for g, own in covered.items():
            if inside & own:
                both = len(inside & own)
                expected[t, g] = (both, both / len(own), both / len(inside))
    assert found.keys() == expected.keys() and len(found) > 50
    assert all(found[k] == pytest.approx(expected[k], abs=1e-9) for k in found)


def test_slanted_borders(spark):
    below, above = ring((0, 0), (40, 0), (40, 40)), ring((0, 0), (40, 40), (0, 40))
    diamond = ring((20, 10), (30, 20), (20, 30), (10, 20))
    found = shares(spark, [(1, [below]), (2, [above])], [(1, [box(10, 10, 20, 20)]), (2, [diamond]), (3, [box(30, 0, 40, 10)])])
    assert found == {
        (1, 1): pytest.approx((50, 0.5, 50 / 800)), (2, 1): pytest.approx((50, 0.5, 50 / 800)),
        (1, 2): pytest.approx((100, 0.5, 100 / 800)), (2, 2): pytest.approx((100, 0.5, 100 / 800)),
        (1, 3): pytest.approx((100, 1, 100 / 800)),
    }


def test_territories_share_out_each_cell(spark, smallest):
    found = territories.territory_cell_shares(spark, smallest)
    per_cell = found.groupBy("grid_id").agg(F.sum("cell_share").alias("s"), F.count(F.lit(1)).alias("n")).collect()
    assert all(r["s"] < 1 + 1e-6 for r in per_cell)
    assert sum(r["n"] > 1 and abs(r["s"] - 1) < 1e-5 for r in per_cell) > 0
