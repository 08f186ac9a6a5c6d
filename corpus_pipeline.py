"""Preparation of a text corpus for training, as stages that hand over documents.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. ``run``
writes its result as Parquet and reads it again for the next stage. A run that is
given the folder of a stopped one goes on after the last complete stage. All
stages but the last keep every column of the documents, whatever its name.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiscope.llm.language import fit_languages, identify_language
from mobiscope.llm.near_duplicates import near_duplicate_groups
from mobiscope.llm.personal_data import mask_personal_data
from mobiscope.llm.source_mixing import mix_sources
from mobiscope.llm.tables import read
from mobiscope.llm.token_ids import encode_texts
from mobiscope.sources.tables import newest_version, shared_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters or unlike every known language; ``lang`` becomes the predicted one."""
    found = identify_language(docs.select(F.struct("*").alias("document"), "text"), fit_languages(docs))
    return _unpacked(found.where(~F.col("rejected")), docs.columns, lang=F.col("lang_pred"))


def _unpacked(rows: DataFrame, columns: list[str], **changed: F.Column) -> DataFrame:
    """The columns of the struct ``document``, some of them changed."""
    return rows.select(*[changed.get(c, F.col("document")[c]).alias(c) for c in columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, one with the smallest id; null comes after all ids.

    Each row is judged by its own text, also where ids are null or repeated. Rows equal in id and text are copies.
    """
    keyed = docs.select(F.struct("*").alias("document"), "doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    groups = near_duplicate_groups(keyed, id_col="row_key").select("row_key", "component_id")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_key")
    first = groups.join(keyed.select("doc_id", "row_key"), "row_key").groupBy("component_id").agg(F.min(place).alias("first"))
    kept = keyed.join(first.select("first.row_key"), "row_key", "left_semi")
    return _unpacked(kept.dropDuplicates(["row_key", "doc_id"]), docs.columns)


def mask_identities(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and thin out documents so that large sources don't dominate."""
    return mix_sources(docs, copy_col=None)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document, ready for training."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_texts(docs, ranks).select(
        "doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("personal_data", mask_identities),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir`` and return the last one's table.

    Each stage is written to ``folder``, by default a new one in the cluster's
    shared folder. Stages that are complete there are read, not run again; what a
    stopped stage left is neither read nor removed.
    """
    docs = read(spark, tables_dir, "documents", "*")
    folder = folder or f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        version = newest_version(spark, f"{folder}/{name}")
        if not version:
            version = time.time_ns()
            stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}/version-{version}")
        docs = spark.read.parquet(f"{folder}/{name}/version-{version}")
    return docs
