"""Day by day updates end with the tables of one full run, also after stops."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mobiscope.operators import validate
from mobiscope.plans import mobility
from mobiscope.plans.daily_update import PublishedPresence, _received, run_daily_update
from mobiscope.sources import tables


def full_tables(spark, tables_dir, before):
    """Both tables from all pings received before a day."""
    pings = _received(tables.read_table(spark, tables_dir, "pings"), before)
    located = mobility.subscriber_location(validate.typed_pings(pings))
    presence = mobility.subscriber_mobility(mobility.zone_matches(located, tables.read_table(spark, tables_dir, "zones")))
    return located, presence


def rows_of(df):
    """Rows in a fixed order; sums of coordinates may differ in their last digits."""
    columns = sorted(df.columns)
    rounded = [F.round(c, 6).alias(c) if c in ("x", "y") else c for c in columns]
    return sorted(map(tuple, df.select(*rounded).collect()), key=repr)


def assert_published(spark, tables_dir, folder, before):
    published = PublishedPresence(spark, tables_dir, folder)
    located, presence = full_tables(spark, tables_dir, before)
    assert rows_of(published.locations()) == rows_of(located)
    assert rows_of(published.mobility()) == rows_of(presence)


def test_days_add_up_to_a_full_run(spark, smallest, tmp_path):
    folder, totals = str(tmp_path / "daily"), {}
    first, last = spark.read.parquet(f"{smallest}/pings.parquet").select(F.to_date(F.min("received_at")), F.to_date(F.max("received_at"))).first()
    day = first
    while day <= last:
        for r in run_daily_update(spark, smallest, folder, day).collect():
            key = (r["grid_id"], r["local_date"], r["hour_class"])
            assert totals.get(key, 0) == r["old_device_hours"] != r["new_device_hours"]
            totals[key] = r["new_device_hours"]
        day += dt.timedelta(days=1)
    presence = mobility.run_subscriber_mobility(spark, smallest).collect()
    assert {k: n for k, n in totals.items() if n} == {(r["grid_id"], r["local_date"], r["hour_class"]): r["device_hours"] for r in presence}
    assert_published(spark, smallest, folder, day)


def test_rerun_and_stops_leave_the_same_tables(spark, odd, tmp_path, monkeypatch):
    folder, day = str(tmp_path / "daily"), dt.date(2026, 3, 5)
    write, left = tables.write_layer, [0]

    def stopping(*args, **kwargs):
        if not left[0]:
            raise RuntimeError("stopped")
        left[0] -= 1
        write(*args, **kwargs)

    monkeypatch.setattr(tables, "write_layer", stopping)
    for writes in (2, 6, 3):
        left[0] = writes
        with pytest.raises(RuntimeError):
            run_daily_update(spark, odd, folder, day)
    monkeypatch.setattr(tables, "write_layer", write)
    changes = rows_of(run_daily_update(spark, odd, folder, day))
    assert changes and rows_of(run_daily_update(spark, odd, folder, day)) == changes
    assert_published(spark, odd, folder, day + dt.timedelta(days=1))
