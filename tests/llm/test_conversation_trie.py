"""The prefix trie against plain dictionaries."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from mobiscope.llm import conversation_trie as trie


def expected(conversations):
    """Rows per node, from a dictionary of all openings."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for opening, ids in members.items():
        below = [o for o in members if o[: len(opening)] == opening]
        parents = {o[:-1] for o in members if o}
        ends = sorted(c for c in ids if c is not None and len(conversations[c]) == len(opening))
        known = [c for c in ids if c is not None]
        above = [c for c in members[opening[:-1]] if c is not None] if opening else []
        saved = sum((len(members[o]) - 1) * len(re.findall("[^\x20\x09-\x0d]+", o[-1][1])) for o in below if o)
        rows.append(
            (
                min(known, default=None),
                len(opening),
                min(above, default=None),
                len(ids),
                sum(len(o) == len(opening) + 1 for o in below),
                sum(o not in parents for o in below),
                saved,
                hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
            )
        )
    return sorted(rows, key=repr)


def made_up_conversations(seed):
    """Chat turns made up for the test; many conversations open alike."""
    rng = random.Random(seed)
    texts = ["hi", "hello there", "a  b\tc", "", "é ü"]
    for c in range(120):
        yield c * 5 - 9, [(rng.choice(["user", "assistant", ""]), rng.choice(texts[: 1 + c % 5])) for _ in range(rng.randint(0, 7))]
    yield None, [("user", "hi")]
    for c in range(1000, 1040):
        yield c, [("user", "hi")] * 20


@pytest.mark.parametrize("shard_nodes", [3, 500_000])
def test_random_conversations_match_dictionary(spark, monkeypatch, shard_nodes):
    monkeypatch.setattr(trie, "SHARD_NODES", shard_nodes)
    made = dict(made_up_conversations(4))
    rows = [(c, t, role or None, text or None, 1, "x") for c, turns in made.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int, node string")
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    found = trie.conversation_trie(turns.repartition(4), ids).collect()
    assert sorted((tuple(r) for r in found), key=repr) == expected(made)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie.conversation_trie(empty).count() == 0


def test_double_array_finds_every_child():
    rng = np.random.default_rng(6)
    pairs = np.unique(np.stack([rng.integers(0, 400, 1500), rng.integers(0, 900, 1500) ** 2 // 900], axis=1), axis=0)
    parent, turn = pairs.T
    base, check = trie.pack_double_array(parent, turn, 400)
    slots = base[parent] + turn
    assert (check[slots] == parent).all() and len(np.unique(slots)) == len(slots)
    assert (check >= 0).sum() == len(slots)
