"""Stages of the corpus pipeline on rows with null and repeated ids."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import keep_one_of_near_duplicates


def test_near_duplicates_with_null_and_repeated_ids(spark):
    one, two, three, four = (" ".join(f"{w}{i}" for i in range(60)) for w in "abcd")
    rows = [(5, one), (None, one + " end"), (None, two), (None, two), (None, three), (7, three), (7, three), (7, four)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, [(5, one), (None, two), (7, three), (7, four)]))


CLASHING = {c: c.upper() for c in ("score", "rejected", "copy", "draws", "steps", "row_key", "lang_pred", "rate", "place")}


def documents(spark):
    """Made-up texts in two invented languages, with columns named like those that stages work with."""
    rng = random.Random(8)
    words = {"xa": ["lomo", "tari", "besu", "kilano"], "yb": ["grunt", "schwip", "throck", "wembly"]}
    rows = [
        (i, " ".join(rng.choice(words[lang]) + rng.choice("aeiou") for _ in range(60)), lang, f"s{i % 3}", i, *CLASHING.values())
        for i, lang in enumerate(["xa", "yb"] * 30)
    ]
    names = ["doc_id", "text", "lang", "source", "n_chars", *CLASHING]
    return spark.createDataFrame(rows, names)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_keeps_columns_of_any_name(spark, name, stage):
    docs = documents(spark)
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns
    rows = kept.select(*CLASHING).distinct().collect()
    assert [r.asDict() for r in rows] == [CLASHING]
    assert stage(spark, docs.limit(0), "").count() == 0


def test_each_language_is_predicted_once(spark):
    plan = corpus_pipeline.keep_known_languages(spark, documents(spark), "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_stopped_run_goes_on_after_its_last_complete_stage(spark, tmp_path, monkeypatch):
    documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    ran = []

    def stage(name, fails=False):
        def apply(spark, docs, tables_dir):
            ran.append(name)
            if fails:
                raise RuntimeError("stopped")
            return docs.withColumn(name, F.lit(len(ran)))

        return name, apply

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("one"), stage("two", fails=True)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/run")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("one"), stage("two")])
    done = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/run")
    assert ran == ["one", "two", "two"] and done.count() == 60 and {"one", "two"} <= set(done.columns)
