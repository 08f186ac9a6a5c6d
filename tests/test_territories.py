"""Pings by territory and trips against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import random
from itertools import groupby

import pytest

from mobiscope.config import BANDS
from mobiscope.plans import mobility, signal, territories
from mobiscope.sources import tables


def plain_trips(rows, stay):
    """Trips from (subscriber, time, ping id, territory) rows."""
    trips = {}
    rows = sorted({r for r in rows if r[3] is not None})
    for subscriber, own in groupby(rows, key=lambda r: r[0]):
        runs = [[r[1] for r in run] + [t] for t, run in ((t, list(g)) for t, g in groupby(own, key=lambda r: r[3]))]
        stays = [(run[-1], run[0], run[-2]) for run in runs if (run[-2] - run[0]).total_seconds() >= stay]
        for (a, _, left), (b, arrived, _) in zip(stays, stays[1:]):
            if a != b:
                band = next(x.name for x in BANDS if x.first_hour <= left.hour <= x.last_hour)
                trips.setdefault((a, b, left.date(), band), []).append((subscriber, (arrived - left).total_seconds()))
    return {k: (len(v), len({s for s, _ in v}), sum(t for _, t in v) / len(v)) for k, v in trips.items()}


def test_trips_of_made_up_rows(spark):
    rng = random.Random(41)
    rows = []
    for subscriber in ("a", "b ", "b", "c"):
        time, place = dt.datetime(2026, 3, 2, 4), 1
        for ping in range(400):
            time += dt.timedelta(seconds=rng.choice([0, 0, 60, 600, 1500]))
            place = rng.choice([1, 2, 3, None]) if rng.random() < 0.15 else place
            rows += [(subscriber, time, rng.randint(0, 10**6), place)] * rng.choice([1, 1, 2])
    feed = spark.createDataFrame(rows, "subscriber_id string, event_time timestamp_ntz, ping_id long, territory_id long")
    found = {tuple(r)[:4]: tuple(r)[4:] for r in territories.territory_trips(feed.repartition(3)).collect()}
    expected = plain_trips(rows, 1800)
    assert found.keys() == expected.keys() and len(found) > 20
    assert all(found[k][:2] == expected[k][:2] and abs(found[k][2] - expected[k][2]) < 1e-6 for k in found)


def test_scorecard_follows_the_published_shares(spark, smallest, tmp_path):
    card = {r["territory_id"]: r for r in territories.run_territory_scorecard(spark, smallest, str(tmp_path)).collect()}
    assert len(card) == tables.read_table(spark, smallest, "territories").count()
    shares = spark.read.parquet(f"{tmp_path}/cell_shares").collect()
    presence, scores = {}, {}
    for r in mobility.run_subscriber_mobility(spark, smallest).collect():
        presence[r["grid_id"]] = presence.get(r["grid_id"], 0) + r["device_hours"]
    for r in mobility.run_attractiveness_index(spark, smallest).collect():
        if r["attractiveness"] is not None:
            scores.setdefault(r["grid_id"], []).append(r["attractiveness"])
    flagged = {r["grid_id"] for r in signal.blank_spot_exposure(spark, smallest).collect()}
    for territory_id, row in card.items():
        own = [s for s in shares if s["territory_id"] == territory_id]
        scored = [(s["overlap_area"], sum(scores[s["grid_id"]]) / len(scores[s["grid_id"]])) for s in own if s["grid_id"] in scores]
        area = sum(s["overlap_area"] for s in own)
        assert row["cells"] == len(own)
        assert row["covered_share"] == pytest.approx(sum(s["territory_share"] for s in own))
        assert row["device_hours"] == pytest.approx(sum(s["cell_share"] * presence.get(s["grid_id"], 0) for s in own))
        assert row["mean_score"] == (pytest.approx(sum(a * v for a, v in scored) / sum(a for a, _ in scored)) if scored else None)
        assert row["blank_share"] == (pytest.approx(sum(s["overlap_area"] for s in own if s["grid_id"] in flagged) / area) if own else None)
    assert any(r["device_hours"] > 0 for r in card.values())
