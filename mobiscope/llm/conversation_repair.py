"""Cheapest repair of conversations with missing, repeated and broken turns.

A repaired conversation has an optional system turn and then pairs of a user
and an assistant turn. Each turn is kept, gets the other role or is deleted,
and turns without text may be inserted. What a turn allows depends only on its
initial and its fault, its symbol; a conversation is a word of such symbols.

The best edits are found from the end. All words with the same best edits and
relative costs from some turn on share one node of an automaton, which holds
the cost to go, the first edit and the state after it for each state of the
role grammar. As relative costs are bounded, the automaton is small. It is
built once and serves all conversations.

Spark brings the turns of a conversation together in order. One pass from the
last turn to the first names the nodes, one in the other direction follows the
best edits. Both are streams, so the memory doesn't grow with a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
EDIT_COST = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED_COST = 5
# States of the role grammar: nothing yet, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEW_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
FOLLOWS = {"su", "ua", "au"}
# A turn that must go, and turns by initial (s, u, a or another), whole and truncated.
MUST_GO = 0
SYMBOLS = [("", False), *((initial, cut) for cut in (False, True) for initial in "sua?")]

REPAIRED = "conv_id long, step long, turn long, given_role string, fault string, edit string, role string, text string"
REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)

Node = tuple[tuple[int, str, int], ...]


def _with_inserts(taken: list[tuple[float, str, int]]) -> Node:
    """The best first edit of each state, given the best one that takes the next turn or ends."""
    best = list(taken)
    for _ in best:
        for state in range(4):
            after = AFTER[state, NEW_ROLE[state][0]]
            best[state] = min(best[state], (EDIT_COST["I"] + best[after][0], "I", after))
    least = min(cost for cost, _, _ in best)
    return tuple((cost - least, edit, after) for cost, edit, after in best)


def _before(symbol: int, node: Node) -> Node:
    """The node of a suffix that has one more turn in front."""
    initial, cut = SYMBOLS[symbol]
    taken = []
    for state in range(4):
        options = [(EDIT_COST["D"] + node[state][0], "D", state)]
        if symbol != MUST_GO:
            moves = [("K", AFTER.get((state, initial))), ("R", AFTER[state, NEW_ROLE[state][0]])]
            options += [
                (EDIT_COST[edit] + cut * TRUNCATED_COST + node[after][0], edit, after)
                for edit, after in moves
                if after is not None
            ]
        taken.append(min(options))
    return _with_inserts(taken)


@lru_cache(maxsize=1)
def suffix_automaton() -> tuple[list[Node], list[list[int]]]:
    """All nodes, and for each the node before it by symbol. Node 0 is the end of a conversation."""
    never = float("inf")
    nodes = [_with_inserts([(0, "", START), (never, "", SYSTEM), (never, "", USER), (0, "", ASSISTANT)])]
    number, before = {nodes[0]: 0}, []
    for node in nodes:
        row = []
        for symbol in range(len(SYMBOLS)):
            found = _before(symbol, node)
            if found not in number:
                number[found] = len(nodes)
                nodes.append(found)
            row.append(number[found])
        before.append(row)
    return nodes, before


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that give every conversation a legal order of roles.

    ``turns`` has ``conv_id, turn, role, text``. A conversation is read by turn,
    null first, equal turns by role and text. A turn's fault is ``blank``,
    ``duplicate`` (role and text stood earlier in the conversation) or
    ``truncated`` (its last visible character isn't one of ``.!?``). Blank and
    duplicate turns are deleted. A null text is blank; a null or unknown role
    can't be kept. Rows with a null ``conv_id`` form one conversation.

    Edits are (K)eep for 0, (R)ole changed for 1, (D)elete for 2 and (I)nsert
    for 5; a truncated turn that stays costs 5 more. Among equally cheap edits,
    the first by alphabet are taken.

    Returns one row per edit, numbered by ``step``: the turn as given, its
    fault, the edit, and the new role and text (null if deleted). A
    conversation's rows lie in one partition, in order.
    """
    given = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    visible = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE))
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    place = F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(4)
    marked = (
        given.withColumn("copy", F.row_number().over(copies))
        .withColumn(
            "fault",
            F.when(visible == "", "blank")
            .when(F.col("copy") > 1, "duplicate")
            .when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "truncated"),
        )
        .withColumn(
            "symbol",
            F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", place + 4).otherwise(place),
        )
    )
    order = ["conv_id", "turn", "role", "text", "copy"]
    backward = marked.sortWithinPartitions(*(F.col(c).desc_nulls_last() for c in order))
    named = backward.mapInArrow(
        _name_nodes, "conv_id long, turn long, role string, text string, copy int, fault string, node int"
    )
    return named.sortWithinPartitions(*(F.col(c).asc_nulls_first() for c in order)).mapInArrow(_follow_edits, REPAIRED)


def repair_report(repaired: DataFrame) -> DataFrame:
    """Per conversation: its faults, the cost and letters of its edits, and a hash of the repaired text.

    ``repaired`` is what :func:`repair_conversations` returns, unchanged. ``gaps``
    counts the turn numbers missing between the first and the last, ``illegal``
    the neighbours whose given roles may not follow each other. The hash is the
    SHA-256 of the lines ``role:text``.
    """
    return repaired.mapInArrow(_report, REPORT)


def _name_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each turn the node of the suffix that it begins; turns come from the last to the first."""
    before, current, node = suffix_automaton()[1], object(), 0
    for batch in batches:
        nodes = []
        for conversation, symbol in zip(batch["conv_id"].to_pylist(), batch["symbol"].to_pylist()):
            if conversation != current:
                current, node = conversation, 0
            node = before[node][symbol]
            nodes.append(node)
        kept = ["conv_id", "turn", "role", "text", "copy", "fault"]
        yield pa.record_batch([*(batch[c] for c in kept), pa.array(nodes, pa.int32())], [*kept, "node"])


def _follow_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    nodes, names = suffix_automaton()[0], [f.split()[0] for f in REPAIRED.split(", ")]
    types = [pa.int64(), pa.int64(), pa.int64(), *[pa.string()] * 5]
    current, state, step, rows = object(), START, 0, []

    def edits(conversation, node: int, turn=None, role=None, text=None, fault=None) -> None:
        """Follow the best edits up to the one that takes the turn, or to the end."""
        nonlocal state, step
        edit = "I"
        while edit == "I":
            _, edit, after = nodes[node][state]
            if not edit:
                return
            step += 1
            if edit == "I":
                rows.append((conversation, step, None, None, None, edit, NEW_ROLE[state], ""))
            else:
                new_role = {"K": role, "R": NEW_ROLE[state], "D": None}[edit]
                rows.append((conversation, step, turn, role, fault, edit, new_role, None if edit == "D" else text))
            state = after

    def taken() -> pa.RecordBatch:
        batch = pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        rows.clear()
        return batch

    for batch in batches:
        columns = (batch[c].to_pylist() for c in ("conv_id", "node", "turn", "role", "text", "fault"))
        for conversation, node, *given in zip(*columns):
            if conversation != current:
                if step:
                    edits(current, 0)
                current, state, step = conversation, START, 0
            edits(conversation, node, *given)
        if rows:
            yield taken()
    if step:
        edits(current, 0)
    if rows:
        yield taken()


class _Summary:
    """Running figures of one conversation."""

    def __init__(self):
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.last = self.initial = None
        self.turns = self.illegal = self.cost = 0
        self.audit, self.text = bytearray(), None

    def add(self, turn, given_role, fault, edit, role, text) -> None:
        self.audit += edit.encode()
        self.cost += EDIT_COST[edit] + TRUNCATED_COST * (fault == "truncated" and edit != "D")
        if edit != "D":
            line = f"{role}:{text}".encode()
            if self.text is None:
                self.text = hashlib.sha256(line)
            else:
                self.text.update(b"\n" + line)
        if edit == "I":
            return
        if fault:
            self.faults[fault] += 1
        initial = (given_role or "")[:1]
        self.illegal += self.initial is not None and self.initial + initial not in FOLLOWS
        self.initial = initial
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        text = self.text or hashlib.sha256()
        return gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), text.hexdigest()


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, types = [f.split()[0] for f in REPORT.split(", ")], [*[pa.int64()] * 7, pa.string(), pa.string()]
    current, summary, rows = None, None, []

    def taken() -> pa.RecordBatch:
        batch = pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        rows.clear()
        return batch

    for batch in batches:
        columns = (batch[c].to_pylist() for c in ("conv_id", "turn", "given_role", "fault", "edit", "role", "text"))
        for conversation, *edit in zip(*columns):
            if summary is None or conversation != current:
                if summary:
                    rows.append((current, *summary.row()))
                current, summary = conversation, _Summary()
            summary.add(*edit)
        if rows:
            yield taken()
    if summary:
        rows.append((current, *summary.row()))
        yield taken()
