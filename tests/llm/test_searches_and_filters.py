"""Vector searches, language, URLs, source mixing and personal data on small made-up rows."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from mobiscope.llm.cover_tree_search import exact_top_k
from mobiscope.llm.language import BUCKETS, _cluster, _packed_counts, _unpacked_counts, fit_languages, identify_language, ngram_counts
from mobiscope.llm.personal_data import find_personal_data, mask_personal_data
from mobiscope.llm.projection_forest_search import nearest_vectors
from mobiscope.llm.source_mixing import mix_sources
from mobiscope.llm.url_filter import filter_urls


def test_vector_searches_against_all_products(spark):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.standard_normal((1500, 12)), 1)
    vectors[100:400] = vectors[100]
    odd = [(-1, None), (-2, [1.0, None] * 6), (-3, [float("nan")] * 12), (-4, [float("inf")] * 12), (-5, [])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    asked = table.where(F.col("id") % 50 == 0)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in exact_top_k(asked, table, 5).collect()}
    near = {(r[0], r[2]) for r in nearest_vectors(asked, table, 5).collect()}
    hits = 0
    for q in range(0, 1500, 50):
        score = vectors @ vectors[q]
        best = sorted((i for i in range(1500) if i != q), key=lambda i: (-round(score[i], 6), i))[:5]
        assert [round(exact[q, n + 1][1], 6) for n in range(5)] == [round(score[i], 6) for i in best]
        hits += sum((q, i) in near or score[i] == score[100] for i in best)
    assert len(exact) == 150 and hits >= 135


def test_language_on_held_out_texts(spark, smallest):
    docs = spark.read.parquet(f"{smallest}/documents.parquet").withColumn("out", F.col("doc_id") % 3 == 0)
    model = fit_languages(docs.where(~F.col("out")))
    judged = identify_language(docs.where("out"), model)
    assert judged.where("lang = lang_pred").count() >= 0.95 * judged.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 %",)], "text string")
    assert {(r["lang_pred"], r["rejected"]) for r in identify_language(odd, model).collect()} == {("und", True)}
    assert fit_languages(docs.limit(0)) is None


def test_urls_follow_the_longest_rule(spark):
    urls = ["http://A.example.ORG/es/1", "x://example.org/en/12?q", "x://b.org/", "x://c.com/de/1#a", "x://c.com/fr/", None, "no", "x://b.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = [tuple(r)[2:6] for r in filter_urls(pages).orderBy("page_id").collect()]
    assert found[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert [f[2] for f in found[1:]] == ["example.org/en/1", "org/", "com/de/", "com/fr/", None, None, None]
    assert found[5][:2] == ("", "") and found[7][:2] == ("b.org", "")


def test_mixing_reaches_target_shares(spark):
    docs = spark.range(20000).select(
        F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 10 > 0, "big").alias("source")
    )
    mixed = mix_sources(docs, {"big": 1.0, None: 3.0}).groupBy("source").count().collect()
    counts = {r["source"]: r["count"] for r in mixed}
    assert abs(counts["big"] - 5000) < 400 and abs(counts[None] - 15000) < 900
    assert mix_sources(docs.limit(0)).count() == 0


def test_personal_data_by_format_and_by_context(spark):
    # Made-up numbers and addresses.
    rows = [(i, f"Write to customer number +49 170 12345{i:02d} now") for i in range(20)]
    rows += [(50, "ask customer number QX-99812345 today"), (51, None), (52, "a@b.c@d.e_x@f.g 1.2.3.4.5 x 4111 1111 1111 1111")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = {r[0]: [tuple(s) for s in r[1]] for r in find_personal_data(docs).collect()}
    assert spans[50] == [("id", 20, 31)] and spans[51] == []
    assert spans[52] == [("email", 0, 5), ("email", 6, 15), ("ip", 16, 23), ("card", 28, 47)]
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(docs).collect()}
    assert masked[50] == "ask customer number [id] today" and masked[0] == "Write to customer number [phone] now"


def test_identifiers_found_by_context_lead_to_further_patterns(spark):
    # Made-up numbers. Each wording shares identifiers only with the one before it.
    texts = [f"Write to customer number +49 170 12345{i:02d} now" for i in range(20)]
    wordings = ["customer number", "passport number", "border file"]
    for n, (one, next_one) in enumerate(zip(wordings, wordings[1:])):
        texts += [f"see {w} QX-{n}99812{i:02d} today" for i in range(12) for w in (one, next_one)]
    texts += ["see border file ZZ-7654321 today", "see other thing ZZ-1234567 today"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r[0]: [tuple(s) for s in r[1]] for r in find_personal_data(docs).collect()}
    assert spans[len(texts) - 2] == [("id", 16, 26)] and spans[len(texts) - 1] == []


def test_masking_with_null_and_repeated_ids(spark):
    # Made-up addresses.
    texts = ["write to a.b@example.org", "c@example.org wrote", "nothing to hide in this text", None]
    rows = [(i, t) for i in (None, 7) for t in texts + texts[:1]]
    masked = mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    own = {texts[0]: "write to [email]", texts[1]: "[email] wrote"}
    assert sorted(map(repr, map(tuple, masked))) == sorted(repr((i, own.get(t, t))) for i, t in rows)


def test_long_identifiers_by_context(spark):
    # Made-up numbers and keys.
    texts = [f"Write to customer number +49 170 12345{i:02d} now" for i in range(20)]
    keys = ["k1234" * 30, "a_name_with_many_letters_2024", "x" * 200_000 + "1234"]
    docs = spark.createDataFrame(list(enumerate(texts + [f"customer number {k}." for k in keys])), "doc_id long, text string")
    spans = {r[0]: [tuple(s) for s in r[1]] for r in find_personal_data(docs).collect()}
    assert [spans[20 + n] for n in range(3)] == [[("id", 16, 16 + len(k))] for k in keys]


def test_long_texts_in_other_languages_are_rejected(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("out", F.col("doc_id") % 3 == 0)
    model = fit_languages(docs.where(~F.col("out")))
    # Made-up sentences in Polish and Finnish, and letters without sense.
    others = [
        "Wczesnym rankiem stary rybak zszedl do portu z siecia na plecach. Nikt nie mowil, bo wiatr niosl juz odglos burzy.",
        "Varhain aamulla vanha kalastaja laskeutui satamaan verkko olallaan. Kukaan ei puhunut, silla tuuli toi jo myrskyn.",
        " ".join(np.random.default_rng(1).choice(list("abcdefghijklmnopqrstuvwxyz"), (40, 7)).astype(object).sum(axis=1)),
    ]
    judged = identify_language(spark.createDataFrame([(3 * t,) for t in others], "text string"), model)
    assert [r["rejected"] for r in judged.collect()] == [True] * 3
    known = docs.where("out")
    short = known.select(F.substring_index("text", " ", 4).alias("text")).where(F.col("text").rlike("[a-z]{3}"))
    assert identify_language(known, model).where("rejected").count() <= 0.005 * known.count()
    assert identify_language(short, model).where("rejected").count() <= 0.01 * short.count()


def test_gathered_language_counts_are_small():
    texts = pa.array(["A short made-up text", None, "abc " * 900])
    packed = _packed_counts(texts)
    assert packed.nbytes < BUCKETS
    assert (_unpacked_counts(pa.chunked_array([packed])) == ngram_counts(texts)).all()


def test_clustering_languages_holds_the_vectors_of_one_at_a_time():
    counts = np.random.default_rng(1).integers(0, 3, (1600, BUCKETS)).astype(np.uint16)
    tracemalloc.start()
    model = _cluster([f"l{i % 8}" for i in range(len(counts))], counts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(set(model.languages)) == 8
    assert peak < 2 * counts.nbytes
