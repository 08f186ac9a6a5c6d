"""Repairs against a plain search for the cheapest edits."""

from __future__ import annotations

import hashlib
import heapq
import random

from mobiscope.llm.conversation_repair import repair_conversations, repair_report, suffix_automaton

COLUMNS = "conv_id long, turn long, role string, text string, step string, node string"


def faults_of(turns):
    seen, faults = set(), []
    for _, role, text in turns:
        visible = (text or "").rstrip(" \t\n\x0b\f\r")
        if not visible:
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append(None if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def cheapest(turns, faults):
    """Cost, letters and lines of the best repair, by trying all edits in the order of their cost."""
    heap, done = [(0, "", 0, "", [])], set()
    while heap:
        cost, audit, i, last, lines = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, audit, lines
        if (i, last) in done:
            continue
        done.add((i, last))

        def push(price, letter, taken, role, text):
            if role[:1] in {"": ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}[last]:
                line = [f"{role}:{text}"]
                heapq.heappush(heap, (cost + price, audit + letter, i + taken, role[:1], lines + line))

        for role in ("user", "assistant"):
            push(5, "I", 0, role, "")
        if i < len(turns):
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, last, lines))
            if faults[i] not in ("blank", "duplicate"):
                extra = 5 * (faults[i] == "truncated")
                push(extra, "K", 1, turns[i][1] or "", turns[i][2])
                for role in ("user", "assistant"):
                    push(1 + extra, "R", 1, role, turns[i][2])


def expected(turns):
    faults = faults_of(turns)
    cost, audit, lines = cheapest(turns, faults)
    numbers = {t for t, _, _ in turns if t is not None}
    initials = [(r or "")[:1] for _, r, _ in turns]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def made_up_conversations(count):
    """Chat turns made up for the test, with many faults, null turns and unknown roles."""
    rng = random.Random(11)
    for i in range(count):
        turns = []
        for t in range(rng.randint(1, 12)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool"])
            text = rng.choice(["Yes.", "No!", "Why? \n", "é ok", "x.y", "", " \t", None]) if rng.random() < 0.4 else f"Turn {t}."
            turns.append((None if rng.random() < 0.05 else t + t * rng.randint(0, 1), role, text))
        yield i - 3 if i else None, turns


def in_order(turns):
    return sorted(turns, key=lambda t: tuple((x is not None, x) for x in t))


def test_random_conversations_match_search(spark):
    made = dict(made_up_conversations(150))
    rows = [(c, *t, "clash", "clash") for c, turns in made.items() for t in turns]
    random.Random(2).shuffle(rows)
    repaired = repair_conversations(spark.createDataFrame(rows, COLUMNS).repartition(5)).cache()
    found = {r[0]: tuple(r)[1:] for r in repair_report(repaired).collect()}
    assert found == {c: expected(in_order(turns)) for c, turns in made.items()}
    lines = {}
    for r in sorted(repaired.collect(), key=lambda r: r["step"]):
        if r["edit"] != "D":
            lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    for c, turns in made.items():
        assert lines.get(c, []) == cheapest(in_order(turns), faults_of(in_order(turns)))[2]


def test_sound_conversation_is_kept(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello!"), (1, 2, "assistant", "Hello.")]
    repaired = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [tuple(r)[2:] for r in repaired.collect()] == [(t, r, None, "K", r, x) for _, t, r, x in rows]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(repair_conversations(empty)).count() == 0


def test_automaton_is_small():
    nodes, before = suffix_automaton()
    assert len(nodes) < 1000 and len(nodes) == len(before)
