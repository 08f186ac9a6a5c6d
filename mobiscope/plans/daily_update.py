"""Daily update of the published locations and zone presence by one day's arrivals.

A day's arrivals touch few subscriber-hours, some of them on earlier dates.
Only these are located again. Their old and new matches with zones give the
changes in presence, and only the local dates they fall on are rewritten.

The new parts of both tables and the changes are prepared in a folder of their
own first. A run that stops while preparing has changed nothing; one that stops
while publishing is finished by the next run from what was prepared. A small
table, ``state``, names the day up to whose start arrivals are published.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiscope import schemas
from mobiscope.functions import bands as bandfn
from mobiscope.operators import validate
from mobiscope.plans import mobility as mob
from mobiscope.sources import tables

HOURS = ["subscriber_id", "hour_start"]
KEYS = ["grid_id", "local_date", "hour_class"]
CHANGES = "grid_id long, local_date date, hour_class string, old_device_hours long, new_device_hours long"


def _received(raw: DataFrame, before: dt.date, since: dt.date | None = None) -> DataFrame:
    """Raw pings received before midnight UTC at the start of ``before``, and not before that of ``since``."""

    def midnight(day: dt.date):
        return F.timestamp_seconds(F.lit(int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.UTC).timestamp())))

    rows = raw.where(F.col("received_at") < midnight(before))
    return rows if since is None else rows.where(F.col("received_at") >= midnight(since))


class PublishedPresence:
    """The tables ``subscriber_location`` and ``subscriber_mobility`` in ``folder``, by local date."""

    def __init__(self, spark: SparkSession, tables_dir: str, folder: str):
        self.spark, self.folder = spark, folder
        self.raw = tables.read_table(spark, tables_dir, "pings")
        self.zones = tables.read_table(spark, tables_dir, "zones").select("grid_id", "geometry")

    def locations(self, folder: str | None = None) -> DataFrame:
        return tables.read_layer(self.spark, f"{folder or self.folder}/subscriber_location", schemas.SUBSCRIBER_LOCATION)

    def mobility(self, folder: str | None = None) -> DataFrame:
        return tables.read_layer(self.spark, f"{folder or self.folder}/subscriber_mobility", schemas.SUBSCRIBER_MOBILITY)

    def published_before(self) -> dt.date | None:
        """The day up to whose start arrivals are in the tables; None if they aren't complete."""
        path = f"{self.folder}/state"
        if not tables.exists(self.spark, f"{path}/_SUCCESS"):
            return None
        return tables.read_layer(self.spark, path, "day date").first()["day"]

    def _set_published_before(self, day: dt.date | None) -> None:
        tables.write_layer(self.spark.createDataFrame([(day,)], "day date").coalesce(1), f"{self.folder}/state")

    def rebuild(self, before: dt.date) -> None:
        """Publish both tables from all pings received before a day."""
        self._set_published_before(None)
        located = mob.subscriber_location(validate.typed_pings(_received(self.raw, before)))
        tables.write_layer(located, f"{self.folder}/subscriber_location", partition_by=["local_date"])
        presence = mob.subscriber_mobility(mob.zone_matches(self.locations(), self.zones))
        tables.write_layer(presence, f"{self.folder}/subscriber_mobility", partition_by=["local_date"])
        self._set_published_before(before)

    def prepare(self, day: dt.date, folder: str) -> None:
        """Write the parts that a day's arrivals change to ``folder``; ``changes`` comes last."""
        after = day + dt.timedelta(days=1)
        arrived = validate.typed_pings(_received(self.raw, after, since=day))
        touched = arrived.select(*HOURS, "local_date").distinct().checkpoint()
        dates = [r["local_date"] for r in touched.select("local_date").distinct().collect()]
        on_dates = F.col("local_date").isin(dates)
        known = validate.typed_pings(_received(self.raw, after)).where(on_dates)
        located = mob.subscriber_location(known.join(touched, HOURS, "left_semi")).checkpoint()
        published = self.locations().where(on_dates)
        kept = published.join(touched, HOURS, "left_anti")
        tables.write_layer(kept.unionByName(located.select(*kept.columns)), f"{folder}/subscriber_location", partition_by=["local_date"])

        def counts(locations: DataFrame, sign: int) -> DataFrame:
            found = mob.presence_counts(mob.zone_matches(locations, self.zones))
            return found.withColumn("device_hours", sign * F.col("device_hours"))

        moved = counts(located, 1).unionByName(counts(published.join(touched, HOURS, "left_semi"), -1))
        changed = moved.groupBy("grid_id", "local_date", "band").agg(F.sum("device_hours").alias("change")).where("change != 0")
        changed = changed.withColumn("hour_class", F.col("band.hour_class")).checkpoint()
        before = self.mobility().where(on_dates).select(*KEYS, "device_hours")
        both = before.join(changed.select(*KEYS, "change"), KEYS, "full").select(
            *KEYS, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("device_hours", "change")]
        )
        now = both.select(
            "grid_id",
            "local_date",
            bandfn.band_named(F.col("hour_class")).alias("band"),
            (F.col("device_hours") + F.col("change")).alias("device_hours"),
        ).where("device_hours > 0")
        tables.write_layer(mob.ranked_presence(now), f"{folder}/subscriber_mobility", partition_by=["local_date"])
        report = both.where("change != 0").select(
            *KEYS, F.col("device_hours").alias("old_device_hours"), (F.col("device_hours") + F.col("change")).alias("new_device_hours")
        )
        tables.write_layer(touched.select("local_date").distinct(), f"{folder}/dates")
        tables.write_layer(report, f"{folder}/changes")

    def publish(self, day: dt.date, folder: str) -> None:
        """Replace the prepared dates in both tables; other dates stay as they are."""
        dates = [r["local_date"] for r in tables.read_layer(self.spark, f"{folder}/dates", "local_date date").collect()]
        for name, rows in (("subscriber_location", self.locations(folder)), ("subscriber_mobility", self.mobility(folder))):
            for date in dates:
                # Written by folder, so that a date whose presence has gone ends up empty.
                part = rows.where(F.col("local_date") == date).drop("local_date")
                tables.write_layer(part, f"{self.folder}/{name}/local_date={date.isoformat()}")
        self._set_published_before(day + dt.timedelta(days=1))


def run_daily_update(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, arrival_date: str = "2026-03-05"
) -> DataFrame:
    """Apply the arrivals of one UTC date to both published tables and return every presence count that changed.

    Days are meant to be applied one after another. If the tables don't stand
    at the start of ``arrival_date``, they are rebuilt from the pings received
    before it. A day that has just been applied is not applied again.
    """
    tables.shared_dir(spark)
    day = dt.date.fromisoformat(str(arrival_date))
    published = PublishedPresence(spark, tables_dir, out_dir or tables.output_dir(spark, "daily_presence", tables_dir))
    folder = f"{published.folder}/prepared/{day.isoformat()}"
    stands = published.published_before()
    ready = tables.exists(spark, f"{folder}/changes/_SUCCESS")
    if not (ready and stands in (day, day + dt.timedelta(days=1))):
        if stands != day:
            published.rebuild(day)
        published.prepare(day, folder)
        stands = day
    if stands == day:
        published.publish(day, folder)
    return tables.read_layer(spark, f"{folder}/changes", CHANGES)
