"""The refreshed demand grid against plain Python."""

from __future__ import annotations

import math
from collections import Counter

from mobiscope.plans import demand_refresh
from mobiscope.sources import tables


def test_grid_equals_plain_python(spark, odd, tmp_path):
    factors = tables.read_table(spark, odd, "demand_factors").collect()
    found = {r["grid_id"]: r for r in demand_refresh.run_demand_refresh(spark, odd, str(tmp_path / "grid")).collect()}
    assert len(found) == len(factors)

    def known(v):
        return None if v is None or math.isnan(v) else v

    raw = {}
    for r in factors:
        pois = None if r["poi_counts"] is None else sum(p["pois"] or 0 for p in r["poi_counts"])
        raw[r["grid_id"]] = (pois, known(r["builtup_distance"]), known(r["road_distance"]))
        per_category = Counter()
        for p in r["poi_counts"] or []:
            if p["category"] is not None:
                per_category[p["category"]] += p["pois"] or 0
        best = min(((-n, c.encode()) for c, n in per_category.items() if n > 0), default=None)
        assert found[r["grid_id"]]["poi_category"] == (best and best[1].decode())
        assert found[r["grid_id"]]["geometry"] == r["geometry"]
    for i, name in enumerate(("poi_norm", "builtup_norm", "road_norm")):
        values = [v[i] for v in raw.values() if v[i] is not None]
        low, high = min(values), max(values)
        for grid_id, v in raw.items():
            share = None if v[i] is None else ((v[i] - low) if i == 0 else (high - v[i])) / (high - low)
            assert found[grid_id][name] == share or math.isclose(found[grid_id][name], share, abs_tol=1e-12)
    assert {r["demand_cluster"] for r in found.values()} & {"High-High", "Low-Low", "Insignificant"}


def test_categories_of_made_up_lists(spark):
    lists = [([("b", 2), ("a", 1), ("a", 1)], "a"), ([(None, 9), ("z", None)], None), ([], None), (None, None), ([("é", 1), ("z", 1)], "z")]
    rows = spark.createDataFrame(lists, "p array<struct<category:string,pois:bigint>>, expected string")
    assert all(a == b for a, b in rows.select(demand_refresh.dominant_category(rows["p"]), "expected").collect())
