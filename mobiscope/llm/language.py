"""Language of a text by its nearest centroid of character n-grams.

A text becomes a vector of hashed runs of one to three bytes, weighted by
TF-IDF and scaled to length 1. Each language has several centroids, found by
clustering its sample texts, so that different kinds of text in one language
are not averaged into one point. The nearest centroid by cosine names the
language.

Short texts are less like their centroid than long ones. So each centroid has a
limit for each size of text, learnt from the sample and from random excerpts of
it, and a text is rejected if its cosine is below. Size is the number of different
n-grams, since a text that repeats one word is no more typical than the word.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiscope.llm.tables import read
from mobiscope.llm.wordhash import pieces, return_freed_memory

BUCKETS = 4096
SAMPLE_TEXTS = 4000
# Texts whose counts are held at once; each takes 8 * BUCKETS bytes.
COUNTED_AT_ONCE = 256
# Text whose n-grams are held at once; they take many times its size.
PIECE_BYTES = 1 << 18
CENTROIDS = 4
ROUNDS = 12
SEED = 7
UNDETERMINED = "und"
SIZES = BUCKETS.bit_length()
# A limit is this share of the least cosine among at least so many texts of about the same size.
LIMIT_SHARE = 0.6
LIMIT_TEXTS = 20


def _letter_bytes() -> np.ndarray:
    """Each byte as a lower-case letter or part of one; anything else as a space."""
    table = np.full(256, 0x20, np.uint8)
    for low in range(ord("a"), ord("z") + 1):
        table[[low, low - 32]] = low
    table[0x80:] = np.arange(0x80, 0x100)
    return table


_LETTERS = _letter_bytes()


def ngram_counts(texts: pa.Array) -> np.ndarray:
    """How often each hashed n-gram occurs in each text, as a row of ``BUCKETS`` counts. Blank runs do not count."""
    counts = np.zeros((len(texts), BUCKETS), np.int64)
    done = 0
    for part in pieces(pa.record_batch([texts], ["text"]), size=PIECE_BYTES):
        counts[done : done + part.num_rows] = _count_together(part["text"])
        done += part.num_rows
    return counts


def _count_together(texts: pa.Array) -> np.ndarray:
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = _LETTERS[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]].astype(np.uint32)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    counts = np.zeros(len(texts) * BUCKETS, np.int64)
    gram, blank = np.zeros(len(data), np.uint32), np.ones(len(data), bool)
    for size in (1, 2, 3):
        stop = len(data) - size + 1
        if stop <= 0:
            break
        gram = (gram[:stop] << np.uint32(8)) | data[size - 1 :]
        blank = blank[:stop] & (data[size - 1 :] == 0x20)
        used = ~blank & (text[:stop] == text[size - 1 :])
        bucket = _bucket(gram[used] + np.uint32(size << 24))
        counts += np.bincount(text[:stop][used] * BUCKETS + bucket, minlength=len(counts))
    return counts.reshape(len(texts), BUCKETS)


def _bucket(gram: np.ndarray) -> np.ndarray:
    return (gram * np.uint32(0x9E3779B1) >> np.uint32(20)).astype(np.int64)


def _scaled(rows: np.ndarray) -> np.ndarray:
    """The rows scaled to length 1 in place; zeros stay."""
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, length, out=rows, where=length > 0)


@dataclass
class LanguageModel:
    """Centroids with their languages, the weight of each n-gram, and the least cosines accepted by centroid and size."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    least: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        rows = counts.astype(np.float32)
        np.log1p(rows, out=rows)
        rows *= self.weights
        return _scaled(rows)

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number and cosine of the nearest centroid of each text, and the text's size as a power of 2."""
        cosines = self.vectors(counts) @ self.centroids.T
        best = cosines.argmax(axis=1)
        size = np.log2(np.maximum((counts > 0).sum(axis=1), 1)).astype(int)
        return best, cosines[np.arange(len(best)), best], size

    def unlike(self, best: np.ndarray, cosine: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether each text is too far from its nearest centroid."""
        return (cosine <= 0) | (cosine < self.least[best, size])


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE_TEXTS) -> LanguageModel | None:
    """Learn a model from texts with a known language, or None if there are none.

    About ``sample`` texts at most are drawn, spread evenly over the languages;
    their n-gram counts are what is gathered.
    """
    known = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    )
    totals = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not totals:
        return None
    each = sample / len(totals)
    shares = F.create_map(*[F.lit(x) for lang, n in totals.items() for x in (lang, min(1.0, each / n))])
    chosen = known.where(F.rand(SEED) < shares[F.col("lang")])
    length = F.length("text")
    start, size = F.floor(F.rand(SEED + 1) * length) + 1, F.ceil(F.pow(length, F.rand(SEED + 2)))
    both = chosen.withColumn("excerpt", F.substr("text", start.cast("int"), size.cast("int"))).select(
        "lang", F.posexplode(F.array("text", "excerpt")).alias("part", "text")
    )
    rows = both.select("lang", "part", F.arrow_udf(_packed_counts, "binary")("text").alias("counts")).toArrow()
    whole, excerpts = (_unpacked_counts(rows["counts"].filter(pc.equal(rows["part"], part))) for part in (0, 1))
    langs = rows["lang"].filter(pc.equal(rows["part"], 0)).to_pylist()
    del rows
    return_freed_memory()
    model = _cluster(langs, whole)
    if model is not None:
        model.least = _least_cosines(model, [whole, excerpts])
    return model


def _least_cosines(model: LanguageModel, samples: list[np.ndarray]) -> np.ndarray:
    """The limit of each centroid for each size; where it has few such texts, that of its language or of all."""
    parts = [c[i : i + 500] for c in samples for i in range(0, len(c), 500)]
    best, cosine, size = (np.concatenate(x) for x in zip(*map(model.nearest, parts)))
    best, cosine, size = (x[cosine > 0] for x in (best, cosine, size))
    names = np.array(model.languages)
    least = np.zeros((len(names), SIZES))
    for centroid, name in enumerate(names):
        for k in range(SIZES):
            near = np.abs(size - k) <= 1
            for group in (best == centroid, names[best] == name, near):
                if (near & group).sum() >= LIMIT_TEXTS:
                    least[centroid, k] = LIMIT_SHARE * cosine[near & group].min()
                    break
            else:
                least[centroid, k] = least[centroid, k - 1] if k else 0
    return least


def _packed_counts(texts: pa.Array) -> pa.Array:
    """The n-gram counts of each text, compressed, since most are zero and Spark's driver gathers them."""
    parts = pieces(pa.record_batch([texts], ["text"]), rows=COUNTED_AT_ONCE)
    counts = [row for part in parts for row in np.minimum(ngram_counts(part["text"]), 65535).astype(np.uint16)]
    return pa.array([zlib.compress(row.tobytes(), 1) for row in counts], pa.binary())


def _unpacked_counts(packed: pa.ChunkedArray) -> np.ndarray:
    counts = np.zeros((len(packed), BUCKETS), np.uint16)
    for row, value in zip(counts, packed):
        row[:] = np.frombuffer(zlib.decompress(value.as_buffer()), np.uint16)
    return counts


def _cluster(langs: list[str], counts: np.ndarray) -> LanguageModel | None:
    """Weigh n-grams by their document frequency and cluster each language's texts by cosine."""
    if not langs:
        return None
    weights = np.log((1 + len(langs)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    model = LanguageModel([], np.zeros((0, BUCKETS), np.float32), weights, np.zeros((0, SIZES)))
    names, centroids = np.array(langs), []
    for lang in sorted(set(langs)):
        own = model.vectors(counts[names == lang])
        own = own[own.any(axis=1)]
        if not len(own):
            continue
        centres = own[:1]
        while len(centres) < min(CENTROIDS, len(own)):
            centres = np.vstack([centres, own[(own @ centres.T).max(axis=1).argmin()]])
        for _ in range(ROUNDS):
            nearest = (own @ centres.T).argmax(axis=1)
            centres = _scaled(
                np.stack([own[nearest == c].sum(axis=0) if (nearest == c).any() else x for c, x in enumerate(centres)])
            )
        centroids.append(centres)
        model.languages += [lang] * len(centres)
    if not centroids:
        return None
    model.centroids = np.concatenate(centroids).astype(np.float32)
    return model


def identify_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` for the whole text.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text without a model. These are rejected too. Columns of these names are replaced.
    """

    def predict(texts: pa.Array) -> pa.Array:
        names, scores, unlike = [], [], []
        for part in pieces(pa.record_batch([texts], ["text"]), rows=COUNTED_AT_ONCE):
            best, cosine, size = model.nearest(ngram_counts(part["text"]))
            names += [model.languages[b] for b in best]
            scores += np.clip(cosine.astype(float), 0, 1).tolist()
            unlike += model.unlike(best, cosine, size).tolist()
        columns = [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(unlike, pa.bool_())]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "unlike"])

    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0), "rejected": F.lit(True)})
    # Spark copies a deterministic function into each filter on its result, and would predict twice.
    found = F.arrow_udf(predict, "lang string, score double, unlike boolean").asNondeterministic()(F.col(text_col))
    readable = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    added = docs.withColumn("score", F.struct(readable.alias("readable"), found.alias("found")))
    return added.withColumns(
        {
            "lang_pred": F.when(F.col("score.readable"), F.col("score.found.lang")).otherwise(UNDETERMINED),
            "rejected": ~F.col("score.readable") | F.col("score.found.unlike"),
            "score": F.when(F.col("score.readable"), F.col("score.found.score")).otherwise(0.0),
        }
    )


def document_languages(spark, tables_dir: str) -> DataFrame:
    """Predicted language of each document, learnt from two thirds of them; the others are marked as held out."""
    docs = read(spark, tables_dir, "documents", "doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    model = fit_languages(docs.where(~F.col("held_out")))
    return identify_language(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )
