"""Published jobs rerun cleanly, and the streaming jobs match their batch definitions."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from mobiscope.plans import expected_sql, ingest, mobility, signal
from mobiscope.streaming import jobs
from tests.compare import assert_same, duckdb_rows, normalise

OTHER_TABLES = ("zones", "demand_grid", "signal_mean", "signal_weighted")


def _rows(df):
    return normalise(df.collect())


def test_mobility_job_rerun_gives_same_tables(spark, smallest):
    out = tempfile.mkdtemp(prefix="mobility-job-")
    first = _rows(mobility.run_mobility_job(spark, smallest, out))
    again = _rows(mobility.run_mobility_job(spark, smallest, out))
    assert first == again
    assert_same(spark.read.parquet(f"{out}/attractiveness_index"), smallest, expected_sql.ATTRACTIVENESS_INDEX)
    locations = spark.read.parquet(f"{out}/subscriber_location").select(*mobility.LOCATION_COLUMNS)
    assert_same(locations, smallest, expected_sql.SUBSCRIBER_LOCATION)
    counts = spark.read.json(f"{out}/stage_counts.json").first().asDict()
    expected = {r.stage: r.row_count for r in mobility.stage_row_counts(spark, smallest).collect()}
    assert counts["raw_pings"] == expected["raw_pings"]
    assert counts["valid_pings"] == expected["valid_pings"]
    assert counts["subscriber_hours"] == expected["subscriber_hours"]
    assert counts["zone_matches"] == expected["zone_matches"]
    assert counts["joined_rows"] == expected["index_rows"]


def test_daily_rerun_replaces_only_its_date(spark, smallest):
    out = tempfile.mkdtemp(prefix="daily-rerun-")
    mobility.run_mobility_job(spark, smallest, out)
    before = spark.read.parquet(f"{out}/subscriber_location")
    others_before = _rows(before.where("local_date <> date'2026-03-04'"))
    day = _rows(mobility.run_subscriber_location_for_date(spark, smallest, out, "2026-03-04"))
    day_again = _rows(mobility.run_subscriber_location_for_date(spark, smallest, out, "2026-03-04"))
    assert day == day_again and len(day) > 0
    after = spark.read.parquet(f"{out}/subscriber_location")
    assert _rows(after.where("local_date <> date'2026-03-04'")) == others_before
    assert after.where("local_date = date'2026-03-04'").count() == len(day)


def test_ingest_rerun_gives_same_table(spark, odd):
    out = tempfile.mkdtemp(prefix="ingest-")
    first = _rows(ingest.run_ping_ingest(spark, odd, out))
    assert first == _rows(ingest.run_ping_ingest(spark, odd, out))
    assert_same(spark.read.parquet(f"{out}/quarantine").drop("batch"), odd, expected_sql.PING_QUARANTINE)


def test_coverage_upsert_is_idempotent(spark, smallest):
    out = tempfile.mkdtemp(prefix="latest-")
    first = _rows(signal.coverage_latest(spark, smallest, out))
    assert first == _rows(signal.coverage_latest(spark, smallest, out))
    assert_same(signal.coverage_latest(spark, smallest, out), smallest, expected_sql.COVERAGE_LATEST)


def _split_by_arrival(source: str, parts: int) -> str:
    """A copy of the tables whose pings are a folder of ``parts`` files in arrival order."""
    folder = tempfile.mkdtemp(prefix="stream-input-")
    for t in OTHER_TABLES:
        shutil.copy(os.path.join(source, f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    pings = pq.read_table(os.path.join(source, "pings.parquet"))
    order = pc.sort_indices(pings, sort_keys=[("received_at", "ascending")])
    pings = pings.take(order)
    os.makedirs(os.path.join(folder, "pings.parquet"))
    step = -(-pings.num_rows // parts)
    for i in range(parts):
        path = os.path.join(folder, "pings.parquet", f"part-{i:05d}.parquet")
        pq.write_table(pings.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


@pytest.mark.parametrize(
    "name,sql",
    [
        ("subscriber_location_stream", expected_sql.SUBSCRIBER_LOCATION_STREAM),
        ("zone_presence_stream", expected_sql.ZONE_PRESENCE_STREAM),
        ("late_ping_stream_audit", expected_sql.LATE_PING_STREAM_AUDIT),
        ("ping_ingest_stream", expected_sql.PING_INGEST),
    ],
)
def test_stream_in_many_batches_with_restart(spark, smallest, name, sql):
    fn = getattr(jobs, name)
    source = _split_by_arrival(smallest, 6)
    out = tempfile.mkdtemp(prefix="stream-out-")
    # First run sees only the first three files, as if the query stopped there.
    hidden = tempfile.mkdtemp(prefix="stream-later-")
    for i in range(3, 6):
        shutil.move(os.path.join(source, "pings.parquet", f"part-{i:05d}.parquet"), hidden)
    partial = {"input_complete": False} if name in ("subscriber_location_stream", "zone_presence_stream") else {}
    fn(spark, source, out, max_files_per_trigger=1, **partial)
    for i in range(3, 6):
        moved = os.path.join(source, "pings.parquet", f"part-{i:05d}.parquet")
        shutil.move(os.path.join(hidden, f"part-{i:05d}.parquet"), moved)
        os.utime(moved, (1_700_000_100 + i, 1_700_000_100 + i))
    result = fn(spark, source, out, max_files_per_trigger=1)
    assert_same(result, smallest, sql)
    # A further restart with no new input changes nothing.
    assert _rows(fn(spark, source, out, max_files_per_trigger=1)) == _rows(result)


def test_location_stream_counts_late_rows(spark, smallest):
    source = _split_by_arrival(smallest, 3)
    out = tempfile.mkdtemp(prefix="stream-late-")
    jobs.subscriber_location_stream(spark, source, out, max_files_per_trigger=1)
    _, rows = duckdb_rows(
        smallest,
        "WITH " + expected_sql.VALID_CTE + " SELECT count(*) FROM valid "
        "WHERE epoch(received_at) > epoch(hour_start) - 7 * 3600 + 3600 + 2 * 3600",
    )
    assert jobs.late_rows_counted(spark, source, "location_stream", out) == rows[0][0]


def test_published_location_table_and_counts(spark, odd):
    out = tempfile.mkdtemp(prefix="location-")
    rows = mobility.publish_subscriber_location(spark, odd, out)
    assert_same(rows, odd, expected_sql.SUBSCRIBER_LOCATION)
    counts = spark.read.json(f"{out}/location_counts.json").first()
    _, raw = duckdb_rows(odd, "SELECT count(*) FROM pings")
    assert counts.raw_pings == raw[0][0] and counts.invalid_pings == counts.raw_pings - counts.valid_pings
    assert any(p.startswith("local_date=") for p in os.listdir(f"{out}/subscriber_location"))


def test_reports_from_published_locations_equal_raw_path(spark, smallest):
    from mobiscope.plans import presence, subscribers

    out = tempfile.mkdtemp(prefix="published-locations-")
    published = mobility.publish_subscriber_location(spark, smallest, out)
    for report in (
        presence.cell_band_pivot,
        presence.locations_outside_zones,
        presence.attractiveness_weekly,
        subscribers.home_work_flows,
        subscribers.zone_transitions,
        signal.blank_spot_exposure,
    ):
        assert _rows(report(spark, smallest, locations=published)) == _rows(report(spark, smallest)), report.__name__
