"""Fingerprint groups against plain Python over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from mobiscope.llm import simhash_groups
from mobiscope.llm.simhash_groups import close_pairs, fingerprint, fingerprint_groups


def plain_fingerprint(text, words):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall("[^\x20\x09-\x0d]+", lower)
    runs = [found[i : i + words] for i in range(len(found) - words + 1)] or ([found] if found else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, bits):
    """The number of the first member of each item's component."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= bits and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_texts_match_plain_python(spark):
    rng = random.Random(3)
    # Made-up words; copies with one word changed lie close to each other.
    texts = [None, "", " \n\t", "one", "ONE", "é É two", "a b c d", "A b\x0bc  d"]
    for _ in range(12):
        base = [rng.choice("abcdefghij") + str(rng.randint(0, 50)) for _ in range(rng.randint(3, 150))]
        for _ in range(4):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    rows = [(i * 3 + 5, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(3)
    prints = [plain_fingerprint(t, 4) for t in texts]
    first = plain_components(prints, 4)
    expected = {r[0]: (f"{p:016x}", rows[f][0]) for r, p, f in zip(rows, prints, first)}
    found = {r[0]: (r[1], r[2]) for r in fingerprint_groups(docs, words=4).collect()}
    assert found == expected
    assert len(set(first)) < len(set(prints)) < len(texts)


def test_null_and_repeated_ids_keep_their_rows(spark):
    rows = [(None, "p q r s t u"), (None, "p q r s t u"), (7, "p q r s t u"), (7, None), (None, "alone here")]
    found = fingerprint_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0), (0, 7), (0, 7), (7, 7), (7, 7)]


def test_empty_table(spark):
    assert fingerprint_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_text_is_read_in_parts(monkeypatch):
    text = " ".join(f"w{i % 97}" for i in range(3000))
    monkeypatch.setattr(simhash_groups, "PART_BYTES", 100)
    assert fingerprint(text.encode(), 4) == plain_fingerprint(text, 4)


@pytest.mark.parametrize("crowded", [1, 4096])
def test_crowded_groups_lose_no_link(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash_groups, "CROWDED", crowded)
    rng = random.Random(9)
    values = {0, (1 << 64) - 1}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(12):
            for _ in range(rng.randint(1, 5)):
                value ^= 1 << rng.randrange(64)
            values.add(value)
    values = sorted(values)
    signed = [int(np.uint64(v).astype(np.int64)) for v in values]
    links = close_pairs(spark.createDataFrame([(s,) for s in signed], "print long"), 4).distinct().collect()
    number = {s: i for i, s in enumerate(signed)}
    pairs = [(number[r["src"]], number[r["dst"]]) for r in links]
    label = list(range(len(values)))
    for _ in values:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    assert label == plain_components(values, 4)
