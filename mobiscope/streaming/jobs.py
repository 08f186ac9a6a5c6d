"""Streaming versions of the ingest and hourly jobs (Structured Streaming).

Pings arrive as an append-only stream in arrival (``received_at``) order. The
jobs use ``foreachBatch`` so every micro-batch reuses the batch code of the
library (each batch is persisted while it is used several times), and make each batch idempotent: whatever a batch writes goes to
partitions keyed by its batch id and is written with dynamic partition
overwrite, so when Spark replays a batch after a failure (it does so from its
checkpoint, which records which batches committed) the replay replaces its
own output instead of adding to it. Progress lives in the checkpoint folder,
so a stopped query restarts where it left off, losing and repeating nothing.

Each batch also records its largest arrival time and how many late rows it
ignored (``progress``; see :func:`late_rows_counted`).

Hourly outputs follow a fixed lateness rule: a valid ping is on time when it
arrives at most two hours after the end of its local clock hour (local time
is UTC + 7). An hour is closed once the stream's arrival time has passed that
limit; it is then computed once from its staged on-time rows and written to
its own output partition. When a bounded input has been read completely, the
remaining open hours are closed as well (end of input).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mobiscope import schemas
from mobiscope.config import ON_TIME_ALLOWANCE_HOURS, UTC_OFFSET_HOURS
from mobiscope.functions import timeparse
from mobiscope.operators import validate
from mobiscope.operators.spatial_join import points_in_polygons
from mobiscope.plans import ingest as ingest_plan
from mobiscope.plans import mobility as mob
from mobiscope.sources import tables


def read_ping_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ping table as a stream with its declared schema.

    ``pings.parquet`` may be one file or a folder of files; new files landing
    in the folder are picked up as they arrive (oldest first), at most
    ``max_files_per_trigger`` per micro-batch.
    """
    reader = spark.readStream.schema(schemas.PINGS).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = tables.table_path(tables_dir, "pings")
    if tables.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", "pings.parquet").parquet(tables_dir)


def _close_seconds(hour_start: F.Column) -> F.Column:
    """Epoch second after which rows of this local hour are late."""
    return timeparse.utc_epoch_seconds(hour_start, UTC_OFFSET_HOURS) + 3600 + ON_TIME_ALLOWANCE_HOURS * 3600


def on_time(typed: DataFrame) -> F.Column:
    return timeparse.instant_seconds(F.col("received_at")) <= _close_seconds(F.col("hour_start"))


def _write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    tables.write_layer(df, path, partition_by=partition_by, replace_partitions=True)


def _read_written(spark: SparkSession, path: str, columns: T.StructType, *keys: str) -> DataFrame:
    """What the batches wrote so far: ``columns`` and the whole-number partition ``keys``; maybe no rows yet."""
    schema = T.StructType([*columns, *[T.StructField(k, T.LongType()) for k in keys]])
    if not tables.exists(spark, path):
        return spark.createDataFrame([], schema)
    return tables.read_layer(spark, path, schema)


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- ingest


def ping_ingest_stream(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the validated, de-duplicated typed ping table current from the ping stream.

    Each batch: rejected rows go to the quarantine (partition of the batch);
    valid rows are reduced to one per ``ping_id`` and anti-joined with the
    published table on ``(ping_id, local_date)`` (copies share their local
    time, so the lookup reads only the batch's date partitions), then written
    into partitions ``(local_date, batch)``. Earlier batches only are looked
    up, so a replayed batch finds the same rows to add.
    """
    out_dir = out_dir or tables.output_dir(spark, "ping_stream", tables_dir)
    typed_path = f"{out_dir}/typed_pings"
    quarantine_path = f"{out_dir}/quarantine"

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _ingest_batch(batch, batch_id)
        finally:
            batch.unpersist()

    def _ingest_batch(batch: DataFrame, batch_id: int) -> None:
        raw = batch.withColumn("batch", F.lit(batch_id))
        _write_partitions(
            validate.rejected_pings(raw).withColumn("batch", F.lit(batch_id)), quarantine_path, ["batch"]
        )
        fresh = ingest_plan.ingest(batch)
        # A batch spans a few local dates (arrivals lag by hours, not
        # weeks); naming them lets the lookup read only those partitions.
        dates = [r[0] for r in fresh.select("local_date").distinct().collect()]
        seen = (
            _read_written(spark, typed_path, schemas.TYPED_PINGS, "batch")
            .where((F.col("batch") < batch_id) & F.col("local_date").isin(dates))
            .select("ping_id", "local_date")
        )
        fresh = fresh.join(seen, ["ping_id", "local_date"], "left_anti")
        _write_partitions(fresh.withColumn("batch", F.lit(batch_id)), typed_path, ["local_date", "batch"])

    stream = read_ping_stream(spark, tables_dir, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(process), f"{out_dir}/_checkpoint")
    return _read_written(spark, typed_path, schemas.TYPED_PINGS, "batch").select(*ingest_plan.TYPED_COLUMNS)


# ---------------------------------------------------------------- closed-hour emitter


def _hourly_stream(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    compute: Callable[[DataFrame], DataFrame],
    out_dir: str | None,
    max_files_per_trigger: int | None = None,
    input_complete: bool = True,
) -> DataFrame:
    """Run the staged closed-hour emitter; ``compute`` maps on-time typed rows to output rows with ``hour_start``.

    With ``input_complete`` the hours still open when the available input is
    exhausted are closed too (a bounded feed has ended); otherwise they wait
    for later input, as in a continuously running deployment.
    """
    out_dir = out_dir or tables.output_dir(spark, name, tables_dir)
    staged_path = f"{out_dir}/staged"
    progress_path = f"{out_dir}/progress"
    result_path = f"{out_dir}/result"
    hour_key = (timeparse.local_seconds(F.col("hour_start")) / 3600).cast("long")
    # Seconds at which an hour's rows become late, written on the partition
    # column so that reading the closing hours prunes staged partitions.
    key_close = F.col("hour_key") * 3600 - UTC_OFFSET_HOURS * 3600 + 3600 + ON_TIME_ALLOWANCE_HOURS * 3600
    # The layouts of what batches write, so that tables without rows can be read as well.
    no_pings = validate.typed_pings(spark.createDataFrame([], schemas.PINGS))
    typed_columns, result_columns = no_pings.schema, compute(no_pings).schema

    def read_progress() -> DataFrame:
        return _read_written(spark, progress_path, _arrivals(no_pings).schema, "batch")

    def emit(hour_filter: F.Column, up_to_batch: int | None) -> None:
        staged = _read_written(spark, staged_path, typed_columns, "hour_key", "batch")
        if up_to_batch is not None:
            staged = staged.where(F.col("batch") <= up_to_batch)
        rows = staged.where(hour_filter).drop("batch", "hour_key")
        out = compute(rows).withColumn("hour_key", hour_key)
        _write_partitions(out, result_path, ["hour_key"])

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _stage_and_emit(batch, batch_id)
        finally:
            batch.unpersist()

    def _stage_and_emit(batch: DataFrame, batch_id: int) -> None:
        typed = validate.typed_pings(batch)
        _write_partitions(
            typed.where(on_time(typed)).withColumn("hour_key", hour_key).withColumn("batch", F.lit(batch_id)),
            staged_path,
            ["hour_key", "batch"],
        )
        _write_partitions(_arrivals(typed).withColumn("batch", F.lit(batch_id)), progress_path, ["batch"])
        progress = read_progress()
        now = progress.where(F.col("batch") <= batch_id).agg(F.max("arrived")).first()[0]
        before = progress.where(F.col("batch") < batch_id).agg(F.max("arrived")).first()[0]
        if now is None:
            return
        closing = key_close < F.lit(now)
        if before is not None:
            closing = closing & (key_close >= F.lit(before))
        emit(closing, batch_id)

    stream = read_ping_stream(spark, tables_dir, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(process), f"{out_dir}/_checkpoint")
    # End of input: close the hours whose limit the stream never passed.
    last = read_progress().agg(F.max("arrived")).first()[0]
    if input_complete and last is not None:
        emit(key_close >= F.lit(last), None)
    return _read_written(spark, result_path, result_columns, "hour_key").drop("hour_key")


def _arrivals(typed: DataFrame) -> DataFrame:
    """One row: the largest arrival time of valid pings and how many of them are late."""
    return typed.agg(
        F.max(timeparse.instant_seconds(F.col("received_at"))).alias("arrived"),
        F.count(F.when(~on_time(typed), 1)).alias("late_rows"),
    )


def late_rows_counted(spark: SparkSession, tables_dir: str, name: str, out_dir: str | None = None) -> int:
    """Late rows the hourly stream ``name`` has ignored so far (summed over its batches)."""
    out_dir = out_dir or tables.output_dir(spark, name, tables_dir)
    progress = f"{out_dir}/progress"
    if not tables.exists(spark, progress):
        return 0
    return int(spark.read.parquet(progress).agg(F.sum("late_rows")).first()[0] or 0)


def subscriber_location_stream(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    input_complete: bool = True,
) -> DataFrame:
    """Hourly subscriber locations from on-time pings, each subscriber-hour emitted once after it closes."""
    result = _hourly_stream(
        spark, tables_dir, "location_stream", mob.subscriber_location, out_dir, max_files_per_trigger, input_complete
    )
    return result.select(*mob.LOCATION_COLUMNS)


def zone_presence_stream(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    input_complete: bool = True,
) -> DataFrame:
    """Distinct subscribers and ping rows per zone and local hour from on-time pings, emitted once per closed hour."""
    zones = tables.read_table(spark, tables_dir, "zones").select("grid_id", "geometry")

    def compute(rows: DataFrame) -> DataFrame:
        return (
            points_in_polygons(rows.select("subscriber_id", "hour_start", "x", "y"), zones)
            .groupBy("grid_id", "hour_start")
            .agg(
                F.count_distinct("subscriber_id").cast("long").alias("subscribers"),
                F.count(F.lit(1)).cast("long").alias("ping_rows"),
            )
        )

    result = _hourly_stream(
        spark, tables_dir, "zone_presence_stream", compute, out_dir, max_files_per_trigger, input_complete
    )
    return result.select("grid_id", "hour_start", "subscribers", "ping_rows")


def late_ping_stream_audit(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per local hour, valid pings arriving after the on-time limit and the worst delay past the hour's end.

    A stateful streaming aggregation (state kept in the checkpoint); each
    batch writes the complete, updated result, replacing the previous one.
    """
    out_dir = out_dir or tables.output_dir(spark, "late_audit", tables_dir)
    result_path = f"{out_dir}/result"
    typed = validate.typed_pings(read_ping_stream(spark, tables_dir, max_files_per_trigger))
    hour_end = timeparse.utc_epoch_seconds(F.col("hour_start"), UTC_OFFSET_HOURS) + 3600
    delay = timeparse.instant_seconds(F.col("received_at")) - hour_end
    late = typed.where(~on_time(typed)).groupBy("hour_start").agg(
        F.count(F.lit(1)).cast("long").alias("late_rows"), F.max(delay).alias("max_delay")
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        tables.write_layer(batch, result_path)

    _run(late.writeStream.outputMode("complete").foreachBatch(process), f"{out_dir}/_checkpoint")
    if not tables.exists(spark, result_path):
        return spark.createDataFrame([], "hour_start timestamp_ntz, late_rows bigint, max_delay double")
    return spark.read.parquet(result_path).select("hour_start", "late_rows", "max_delay")
