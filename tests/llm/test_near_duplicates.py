"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from mobiscope.llm import near_duplicates
from mobiscope.llm.near_duplicates import near_duplicate_groups


def shingle_set(text, words):
    folded = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    found = re.findall("[^\x20\x09-\x0d]+", folded)
    if not found:
        return frozenset()
    if len(found) < words:
        return frozenset([tuple(found)])
    return frozenset(tuple(found[i : i + words]) for i in range(len(found) - words + 1))


def expected(rows, words, percent):
    sets = {i: shingle_set(t, words) for i, t in rows if i is not None}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def texts_with_edits(rng):
    """Made-up texts: families of edited copies from 1 to 300 words, with a passage that many share."""
    words = [f"w{i}" for i in range(3000)]
    shared = " ".join(rng.choices(words, k=40))
    rows = []
    for size in (1, 2, 3, 5, 8, 12, 20, 30, 45, 70, 110, 180, 300):
        for _ in range(3):
            base = rng.choices(words, k=size)
            for edits in (0, 0, 1, 1, 2, 3, 4, 6, 9):
                copy = list(base)
                for _ in range(min(edits, size)):
                    at = rng.randrange(len(copy) + 1)
                    copy[at : at + rng.randint(0, 2)] = rng.choices(words, k=rng.randint(0, 1))
                text = " ".join(copy)
                rows.append((len(rows) * 3, text.upper() if rng.random() < 0.1 else text))
        rows.append((len(rows) * 3, f"{shared} {' '.join(rng.choices(words, k=size))}"))
    rng.shuffle(rows)
    return rows + [(-1, None), (-2, ""), (-3, " \t"), (-4, "É é"), (-5, "é é"), (None, "w1 w2 w3"), (-6, "x " * 900)]


@pytest.mark.parametrize("words, percent, block", [(3, 90, 1024), (5, 80, 1024), (3, 80, 4)])
def test_groups_match_all_pairs(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", block)
    rows = texts_with_edits(random.Random(words + percent))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = {r[0]: (r[1], r[2]) for r in near_duplicate_groups(docs, words, percent).collect()}
    assert found == expected(rows, words, percent)


def test_passage_in_many_documents_is_common(spark):
    rows = [(i, f"a b c d e f {i} x{i} y{i}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert len(near_duplicates._common_shingles(docs, 5)) == 2
    assert {r["component_id"] for r in near_duplicate_groups(docs).collect()} == set(range(40))


def test_empty_table_and_extra_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, key string, component long")
    assert near_duplicate_groups(docs).count() == 0


def test_groups_in_many_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 4)
    rng = random.Random(21)
    # Made-up words; each text loses some words of the one before it, so sizes spread over several bands.
    text, texts = [f"w{rng.randint(0, 10**6)}" for _ in range(400)], []
    while len(text) > 100:
        texts.append(" ".join(text))
        text = text[: len(text) - rng.randint(5, 60)]
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if 100 * len(x & y) >= 80 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    found = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == dict(enumerate(label))


@pytest.mark.parametrize("buckets", [1, 8, 200])
def test_sets_are_named_once_per_shared_fragment_with_any_number_of_buckets(buckets):
    # Sets 1 and 2 share 100 fragments, and 3 shares one with both; 1 comes twice. The last bits say how many a link takes.
    one, two, three, alone = (n << 16 | needed for n, needed in [(1, 100), (2, 101), (3, 2), (4, 1)])
    fragments = near_duplicates.mix(np.arange(1000, dtype=np.uint64))
    held = [(fragments[a:b], np.full(b - a, owner)) for owner, a, b in
            [(one, 0, 150), (two, 50, 200), (one, 0, 150), (three, 149, 150), (three, 300, 400), (alone, 500, 600)]]
    packed = pa.Table.from_batches([near_duplicates._pack_owners(part, buckets) for part in (held[:2], held[2:])])
    groups = [packed.filter(pc.equal(packed["bucket"], b)) for b in range(buckets)]
    named = pa.concat_tables([near_duplicates._name_sharing(group, 5) for group in groups])
    assert sum(len(owners) for owners in named["owners"].to_pylist()) == 8 * (100 + 100 + 1)
    slots = [named.filter(pc.equal(named["slot"], slot)) for slot in range(5)]
    assert [near_duplicates._sharing_enough(slot)["set_id"].to_pylist() for slot in slots] == [[], [1], [], [], []]


def test_long_texts_that_share_a_passage_are_not_compared(spark, monkeypatch):
    compared = []
    verified = near_duplicates._verified_links
    monkeypatch.setattr(
        near_duplicates, "_verified_links", lambda texts, sets, *a: compared.extend(sets.collect()) or verified(texts, sets, *a)
    )
    rng = random.Random(3)
    # Made-up texts of 800 words; each has a passage of 60 words in common with the next one. The last two are near duplicates.
    passages = [[f"w{rng.randint(0, 10**9)}" for _ in range(60)] for _ in range(41)]
    texts = [a + [f"w{rng.randint(0, 10**9)}" for _ in range(680)] + b for a, b in zip(passages, passages[1:])]
    texts.append([*texts[-1][:-5], "other"])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(docs).collect()}
    assert groups == {**{i: i for i in range(40)}, 40: 39}
    sizes = Counter(r["component"] for r in compared)
    assert max(sizes.values()) == 2
