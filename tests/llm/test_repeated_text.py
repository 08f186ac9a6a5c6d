"""Repeated passages against a plain dictionary of windows."""

from __future__ import annotations

import random
import re

from mobiscope.llm.repeated_text import remove_repeated_passages


def expected(rows, width):
    words = {i: re.findall("[^\x20\x09-\x0d]+", t or "") for i, t in rows}
    seen, result = set(), {}
    for i in sorted(words, key=lambda x: (x is not None, x)):
        cut = set()
        for s in range(len(words[i]) - width + 1):
            window = tuple(words[i][s : s + width])
            if window in seen:
                cut.update(range(s, s + width))
            seen.add(window)
        result[i] = (" ".join(w for n, w in enumerate(words[i]) if n not in cut), len(words[i]), len(cut))
    return result


def run(spark, rows, width):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = remove_repeated_passages(docs, width).collect()
    for r in found:
        spans = [(s["start"], s["stop"]) for s in r["removed"]]
        assert sum(b - a for a, b in spans) == r["n_removed"]
        assert all(x[1] < y[0] for x, y in zip(spans, spans[1:]))
    return {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in found}


def test_random_texts_match_dictionary(spark):
    rng = random.Random(5)
    # Made-up words, some with other white space and letters of several bytes.
    passages = [[rng.choice(["a", "bé", "c", "日本", "x y"]) for _ in range(rng.randint(1, 30))] for _ in range(12)]
    rows = []
    for i in range(80):
        text = []
        for _ in range(rng.randint(0, 5)):
            text += rng.choice(passages)
        rows.append((i * 7, rng.choice([" ", "  ", "\n\t", "\x0b"]).join(text) + rng.choice(["", " "])))
    rows += [(-4, None), (-5, ""), (-6, " \n"), (None, "a c a c a c a c a c"), (10**12, "same " * 50)]
    assert run(spark, rows, 6) == expected(rows, 6)
    assert run(spark, rows, 20) == expected(rows, 20)


def test_empty_table_and_extra_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, key string, spans string")
    assert remove_repeated_passages(docs).count() == 0


def test_rows_that_share_an_id_are_documents_of_their_own(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(n)) for w, n in (("a", 30), ("b", 9), ("c", 300)))
    rows = [(i, t) for i in (None, 4) for t in (one, one, two, three, None)] + [(9, one), (9, "x y"), (9, "x y"), (8, two)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for parts in (1, 5):
        found = remove_repeated_passages(docs.repartition(parts), 6).collect()
        kept = sorted((repr(r["doc_id"]), r["text"]) for r in found if r["text"])
        assert kept == [("9", "x y"), ("9", "x y"), ("None", one), ("None", two), ("None", three)]
        assert len(found) == len(rows) and sum(r["n_removed"] for r in found) == 30 * 4 + 9 * 2 + 300
