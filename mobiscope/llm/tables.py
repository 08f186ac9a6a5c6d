"""Reading the tables of texts, pages and vectors."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from mobiscope.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of a table in ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name)).select(*columns)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which users size to their data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def arrow_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send Python workers ``rows`` rows at a time, for jobs that run inside the block. The session's setting comes back."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)
