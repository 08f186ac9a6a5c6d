"""Queries without expected-result SQL, checked against plain-Python brute force or exact round trips."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from mobiscope.plans import  ingest, mobility, presence
from tests.compare import duckdb_rows
from mobiscope.plans import expected_sql


def _table(tables_dir, name):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def _ring_area_moments(ring):
    a2 = mx = my = 0.0
    for p, q in zip(ring, ring[1:]):
        t = p["x"] * q["y"] - q["x"] * p["y"]
        a2 += t
        mx += (p["x"] + q["x"]) * t
        my += (p["y"] + q["y"]) * t
    return a2 / 2, mx / 6, my / 6


def _inside(ring, x, y):
    odd = False
    for p, q in zip(ring, ring[1:]):
        if (p["y"] > y) != (q["y"] > y) and x < p["x"] + (y - p["y"]) * (q["x"] - p["x"]) / (q["y"] - p["y"]):
            odd = not odd
    return odd


def brute_region(geom):
    """Even-odd area and centroid of a polygon by nesting depth of its rings."""
    if geom is None:
        return None
    area = mx = my = 0.0
    for i, r in enumerate(geom):
        if not r:
            continue
        a, m_x, m_y = _ring_area_moments(r)
        depth = sum(1 for j, o in enumerate(geom) if j != i and o and _inside(o, r[0]["x"], r[0]["y"]))
        sign = 1 if depth % 2 == 0 else -1
        orient = 1 if a > 0 else (-1 if a < 0 else 0)
        area += sign * abs(a)
        mx += sign * orient * m_x
        my += sign * orient * m_y
    return area, (mx / area if area else None), (my / area if area else None)


def brute_perimeter(geom):
    return sum(math.dist((p["x"], p["y"]), (q["x"], q["y"])) for r in geom if r for p, q in zip(r, r[1:]))


def test_ping_sorted_export_is_globally_ordered(spark, sf001):
    out = tempfile.mkdtemp(prefix="sorted-")
    rows = ingest.ping_sorted_export(spark, sf001, out)
    files = sorted(f for f in os.listdir(out) if f.endswith(".parquet"))
    seq = [r for f in files for r in pq.read_table(os.path.join(out, f)).to_pylist()]
    keys = [(r["subscriber_id"].encode(), r["event_time"], r["ping_id"]) for r in seq]
    assert keys == sorted(keys)
    _, valid = duckdb_rows(sf001, "WITH " + expected_sql.VALID_CTE + " SELECT count(*) FROM valid")
    assert len(seq) == valid[0][0] == rows.count()


def test_attractiveness_preview_is_first_twenty(spark, sf001):
    preview = presence.attractiveness_preview(spark, sf001).collect()
    full = mobility.run_attractiveness_index(spark, sf001).drop("geometry").collect()
    assert len(preview) == min(20, len(full))
    key = sorted((r.grid_id, r.local_date, r.hour_class) for r in full)[:20]
    assert sorted((r.grid_id, r.local_date, r.hour_class) for r in preview) == key


def _exact(tables_dir, sql):
    con = duckdb.connect()
    for t in ("pings", "zones", "demand_grid", "signal_mean", "signal_weighted"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def _lower_rank(values, q):
    s = sorted(values)
    return s[max(0, math.ceil(q * len(s)) - 1)]
