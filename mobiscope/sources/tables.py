"""Reading input layers and publishing result tables.

Inputs are Parquet files named ``<table>.parquet`` inside one folder; each is
read with its declared schema so Catalyst can prune columns and push filters
into the scan. Results are written with ``overwrite`` semantics: Spark's file
committer only makes a job's files visible when the job commits, and a rerun
replaces the folder, so a job stopped half way and started again leaves exactly
the output of one clean run.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mobiscope import schemas


def table_path(base_dir: str, name: str) -> str:
    """Path of input table ``name`` inside ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, row_key: bool = False) -> DataFrame:
    """Read one input table with its declared schema.

    With ``row_key`` a column ``row_key`` identifies each stored row by a
    hash of its file and position in the file. Unlike a generated id it is
    the same however often and wherever the scan is recomputed, so it can be
    used to join a row with something derived from it.
    """
    df = spark.read.schema(schemas.INPUTS[name]).parquet(table_path(base_dir, name))
    if row_key:
        df = df.withColumn("row_key", F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    return df


def read_layer(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read a layer written by :func:`write_layer` (Parquet, JSON or ORC) with a declared schema."""
    return spark.read.schema(schema).format(fmt).load(path)


def write_layer(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    replace_partitions: bool = False,
) -> None:
    """Publish ``df`` at ``path``.

    With ``replace_partitions`` only the partitions present in ``df`` are
    replaced (dynamic partition overwrite); otherwise the whole folder is.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if replace_partitions:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by the whole cluster, as named by ``spark.checkpoint.dir``.

    Published tables and lineage cuts live under it. Only when a local-mode
    session names no such folder (a laptop run or a test) is a fresh local one
    created and registered, so ``DataFrame.checkpoint`` works as well; on a
    cluster a missing setting is an error rather than a machine-local folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "published tables and lineage cuts are written there"
        )
    local = tempfile.mkdtemp(prefix="mobiscope-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return local


# Version of the layout of published tables and stream state; raised when a
# change would make earlier state unreadable, so old state is never resumed.
LAYOUT_VERSION = 2


def output_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """A stable folder under the shared folder for the tables ``job`` builds from ``tables_dir``.

    The folder is keyed by the input folder as well, so runs over different
    inputs never write into each other's tables, while reruns over the same
    input replace their own.
    """
    token = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/mobiscope/v{LAYOUT_VERSION}/{job}/{token}"


def newest_version(spark: SparkSession, path: str) -> int:
    """The highest number of a completely written folder ``version-<number>`` in ``path``; 0 without one."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/version-*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return max((int(f.getPath().getParent().getName().split("-")[1]) for f in found or []), default=0)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()
