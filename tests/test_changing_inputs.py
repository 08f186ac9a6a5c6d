"""Streams and published tables whose input has no usable rows yet, grows or shrinks. All rows are made up."""

from __future__ import annotations

import datetime as dt
import math
import os

from mobiscope import schemas
from mobiscope.operators.centre import weighted_mean_center
from mobiscope.plans import mobility, presence, signal
from mobiscope.streaming import jobs


def _arrival(hour: int) -> dt.datetime:
    return dt.datetime(2026, 3, 4, hour, 30, tzinfo=dt.timezone.utc)


def _write_pings(spark, folder, *files):
    for number, rows in enumerate(files):
        path = f"{folder}/pings.parquet"
        before = set(os.listdir(path)) if os.path.exists(path) else set()
        spark.createDataFrame(rows, schemas.PINGS).coalesce(1).write.mode("append").parquet(path)
        for name in set(os.listdir(path)) - before:
            os.utime(f"{path}/{name}", (1_700_000_000 + number, 1_700_000_000 + number))


def test_ingest_stream_whose_first_batch_is_all_invalid(spark, tmp_path):
    _write_pings(
        spark,
        tmp_path,
        [(1, "a", "no time", 1.0, 1.0, _arrival(5))],
        [(2, "a", "2026-03-04 12:00:00", 1.0, 1.0, _arrival(5))],
        [(2, "a", "2026-03-04 12:00:00", 1.0, 1.0, _arrival(6))],
    )
    result = jobs.ping_ingest_stream(spark, str(tmp_path), f"{tmp_path}/out", max_files_per_trigger=1)
    assert [r.ping_id for r in result.collect()] == [2]


def test_location_stream_with_only_late_rows_first_and_no_closed_hour(spark, tmp_path):
    # Local time is seven hours ahead: the first ping arrives five hours late, the second at once.
    _write_pings(
        spark,
        tmp_path,
        [(1, "a", "2026-03-04 12:00:00", 1.0, 1.0, _arrival(12))],
        [(2, "a", "2026-03-04 20:10:00", 2.0, 3.0, _arrival(13))],
    )
    args = (spark, str(tmp_path), f"{tmp_path}/out", 1)
    assert jobs.subscriber_location_stream(*args, input_complete=False).collect() == []
    closed = jobs.subscriber_location_stream(*args).collect()
    assert [(r.subscriber_id, r.hour, r.x, r.y) for r in closed] == [("a", 20, 2.0, 3.0)]


def test_presence_stream_without_a_ping_in_a_zone(spark, tmp_path):
    _write_pings(spark, tmp_path, [(1, "a", "2026-03-04 12:00:00", 1.0, 1.0, _arrival(5))])
    far = [[(x, y) for x, y in ((900.0, 900.0), (910.0, 900.0), (910.0, 910.0), (900.0, 900.0))]]
    spark.createDataFrame([(7, far)], schemas.ZONES).write.parquet(f"{tmp_path}/zones.parquet")
    result = jobs.zone_presence_stream(spark, str(tmp_path), f"{tmp_path}/out")
    assert result.columns == ["grid_id", "hour_start", "subscribers", "ping_rows"]
    assert result.collect() == []


def test_daily_rerun_empties_a_date_without_pings(spark, tmp_path):
    pings = [(n, "a", f"2026-03-0{n} 12:00:00", 1.0, 1.0, _arrival(5)) for n in (3, 4)]
    _write_pings(spark, tmp_path / "before", pings)
    _write_pings(spark, tmp_path / "after", pings[:1])
    out = f"{tmp_path}/out"
    for day in ("2026-03-03", "2026-03-04"):
        assert mobility.run_subscriber_location_for_date(spark, f"{tmp_path}/before", out, day).count() == 1
    assert mobility.run_subscriber_location_for_date(spark, f"{tmp_path}/after", out, "2026-03-04").count() == 0
    left = spark.read.schema(schemas.SUBSCRIBER_LOCATION).parquet(f"{out}/subscriber_location").collect()
    assert [str(r.local_date) for r in left] == ["2026-03-03"]


def test_coverage_upsert_of_a_grown_input_after_a_stopped_merge(spark, tmp_path):
    def merge(folder, ids):
        rows = [(i, 1, *[None] * 4, "op", "s", -90.0 - i, "P1", "good", None) for i in ids]
        path = f"{tmp_path}/{folder}"
        spark.createDataFrame(rows, schemas.SIGNAL_WEIGHTED).write.parquet(f"{path}/signal_weighted.parquet")
        return [(r.feature_id, r.superseded) for r in signal.coverage_latest(spark, path, f"{tmp_path}/out").collect()]

    assert merge("first", [3, 5]) == [(5, 1)]
    os.makedirs(f"{tmp_path}/out/version-2/_temporary")  # what a merge leaves that was stopped while writing
    assert merge("grown", [3, 5, 7]) == [(7, 2)]
    assert merge("older", [3]) == [(7, 2)]


def test_blank_spot_changes(spark):
    def published(month, category, grid_id=1):
        return (month, dt.date(2025, month, 1), grid_id, "op", "s", 1, -100.0, category)

    history = spark.createDataFrame(
        [published(m, c) for m, c in ((1, "P4"), (2, "P4"), (3, "p4"), (5, None), (6, "P4"), (6, "P1"))]
        + [published(1, "P4", 2), published(1, "P4", 3), published(1, "P4", None)],
        schemas.COVERAGE_HISTORY,
    )
    demand = spark.createDataFrame(
        [(1, None), (1, "High-High"), (2, "high-high")], "grid_id long, demand_cluster string"
    )
    rows = signal.blank_spot_changes(history, demand).orderBy("grid_id", "published_on").collect()
    month = [(r.grid_id, r.published_on.month, r.previous_on and r.previous_on.month) for r in rows]
    assert month == [(1, 1, None), (1, 2, 1), (1, 3, 2), (1, 5, 3), (1, 6, 5), (2, 1, None)]
    assert [r.change for r in rows] == ["first", "still_blank", "fixed", "still_clear", "new", "first"]
    assert [r.blank_since and r.blank_since.month for r in rows] == [1, 1, None, None, 6, None]


def test_weighted_mean_center_of_any_grouping(spark):
    points = spark.createDataFrame(
        [
            ("a", 0.0, 0.0, 1.0),
            ("a", 4.0, 8.0, 3.0),
            ("a", 9.0, math.nan, 1.0),
            ("a", 9.0, 9.0, -1.0),
            ("a", 9.0, 9.0, None),
            ("b", 1.0, 1.0, 0.0),
            ("b", 3.0, 5.0, 0.0),
            ("c", None, 5.0, 1.0),
        ],
        "name string, x double, y double, w double",
    )
    by_name = {tuple(r) for r in weighted_mean_center(points, ["name"], "w").collect()}
    assert by_name == {("a", 3.0, 6.0, 2, 4.0), ("b", 2.0, 3.0, 2, 0.0)}
    assert [tuple(r) for r in weighted_mean_center(points.where("name = 'b'")).collect()] == [(2.0, 3.0, 2, 2.0)]
    assert weighted_mean_center(points.where("name = 'c'")).collect() == []


def test_dwell_weighted_presence_has_the_counts_of_mobility(spark, smallest):
    keys = ["grid_id", "local_date", "hour_class", "device_hours", "relative_value"]
    found = presence.zone_dwell_weighted_presence(spark, smallest)
    counted = {tuple(r) for r in mobility.run_subscriber_mobility(spark, smallest).select(*keys).collect()}
    rows = found.collect()
    assert {tuple(r[k] for k in keys) for r in rows} == counted and len(rows) == len(counted)
    assert all(0 <= r.mean_dwell < 3600 for r in rows)
    matches = mobility.located_zone_matches(spark, smallest)
    assert sum(r.dwell_seconds for r in rows) == matches.groupBy().sum("total_dwell").first()[0]


def test_regency_centres_weigh_every_subscriber_hour(spark, smallest):
    rows = presence.regency_presence_centres(spark, smallest).collect()
    regencies = spark.read.parquet(f"{smallest}/demand_grid.parquet").select("grid_id", "admin_2").distinct()
    placed = mobility.run_subscriber_mobility(spark, smallest).join(regencies, "grid_id")
    assert rows and sum(r.total_weight for r in rows) == placed.groupBy().sum("device_hours").first()[0]
