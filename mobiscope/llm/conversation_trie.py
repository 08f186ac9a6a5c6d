"""Prefix trie of conversations, with sums over every subtree.

Conversations that open with the same turns share nodes. A node is named by a
128-bit hash of its turns, so Spark counts its members with an ordinary
aggregation, combined before the shuffle; thousands of equal conversations cost
no more than one. Below a node with one member there is nothing left to add up.

Subtrees of shared nodes are summed in prefix shards. A shard packs its nodes
into a double-array trie: the child of node ``p`` by turn ``t`` lies in slot
``BASE[p] + t``, and ``CHECK`` of that slot names ``p``. Turns have dense
numbers within a shard. Openings with too many nodes for one shard are split by
their next turns; the nodes above the shards are merged by Spark, level by level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiscope.sources.tables import shared_dir

ROOT = bytes(16)
# Depths at which a crowded opening can be split into shards; below the last one, a subtree is one shard.
SPLIT_DEPTHS = (1, 2, 4, 8, 16)
SHARD_NODES = 500_000
FIT_TRIES = 64
PATHS = "conv_id long, node binary, parent binary, turn binary, depth long, words long, path array<long>, ends boolean"
SUMS = "node binary, parent binary, depth long, leaves long, saved long"
NODE = ["node", "parent", "turn", "depth", "words", "path"]


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``; null roles and texts are taken
    as empty. Turns are ordered by ``turn``, null first, equal ones by a hash of
    role and text. ``conversations`` may list ids (``conv_id``) that have no
    turns; they belong to the root. Turns with a null id are one conversation
    that counts but is never the smallest member.

    A node's members are the conversations that open with its ``depth`` turns.
    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (words that
    needn't be read again if each node below is read once) and ``ends_sha256``,
    a hash of the sorted ids of members without further turns.
    """
    shared_dir(turns.sparkSession)
    paths = _paths(turns, turns if conversations is None else conversations).checkpoint()
    counted = paths.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
    nodes = counted.checkpoint()
    families = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("single")
    )
    ends = (
        paths.where("ends").select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
        .mapInArrow(_hash_ids, "node binary, ends_sha256 string")
    )
    known = nodes.join(families, "node", "left").fillna(0, ["n_children", "single"])
    shared = known.where(F.col("n_convs") > 1).checkpoint()
    sums = _subtree_sums(shared).select("node", "leaves", "saved")
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_id"))
    return (
        known.join(sums, "node", "left")
        .join(ends, "node", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id",
            "depth",
            F.when(F.col("depth") > 0, F.coalesce("parent_id", "conv_id")).alias("parent_conv_id"),
            "n_convs",
            "n_children",
            F.coalesce("leaves", F.lit(1)).cast("long").alias("n_leaves"),
            F.coalesce("saved", F.lit(0)).cast("long").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation's nodes, from the root on. The texts stay behind; only hashes are shuffled."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    hashed = turns.select(
        "conv_id",
        "turn",
        F.unhex(F.md5(content.cast("binary"))).alias("content"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    begins = conversations.select("conv_id").distinct().select(
        "conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("binary").alias("content"), F.lit(0).alias("words")
    )
    order = ["conv_id", F.col("content").isNotNull(), "turn", "content"]
    return hashed.unionByName(begins).repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_name_prefixes, PATHS)


def _name_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name each opening by a hash of the one before it and its last turn. A row without content begins a conversation."""
    names = [f.split()[0] for f in PATHS.split(", ")]
    types = [pa.int64(), *[pa.binary()] * 3, pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.bool_()]
    last = None

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for batch in batches:
        rows = []
        for conversation, content, words in zip(*(batch[c].to_pylist() for c in ("conv_id", "content", "words"))):
            if last:
                rows.append((*last, content is None))
            if content is None:
                last = (conversation, ROOT, None, None, 0, 0, [])
                continue
            _, parent, _, _, depth, _, path = last
            node = hashlib.md5(parent + content).digest()
            if depth + 1 in SPLIT_DEPTHS:
                path = [*path, int.from_bytes(node[:8], "little", signed=True)]
            last = (conversation, node, parent, content, depth + 1, words, path)
        if rows:
            yield packed(rows)
    if last:
        yield packed([(*last, True)])


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of the ids of each node; nodes and ids come sorted."""
    current, found = None, []

    def packed() -> pa.RecordBatch:
        done = [(n, h.hexdigest()) for n, h, _ in found]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), (pa.binary(), pa.string()))], ["node", "ends_sha256"])

    for batch in batches:
        for node, conversation in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist()):
            if node != current:
                current = node
                found.append([node, hashlib.sha256(), b""])
            if conversation is not None:
                found[-1][1].update(found[-1][2] + str(conversation).encode())
                found[-1][2] = b","
        if len(found) > 1:
            *found, open_node = found
            yield packed()
            found = [open_node]
    if found:
        yield packed()


def _subtree_sums(shared: DataFrame) -> DataFrame:
    """Leaves and saved words in the subtree of each shared node."""
    openings = shared.select(F.explode("path").alias("opening")).groupBy("opening").count()
    # At most len(SPLIT_DEPTHS) * nodes / SHARD_NODES numbers.
    crowded = [r["opening"] for r in openings.where(F.col("count") > SHARD_NODES).collect()]
    roomy = F.filter("path", lambda opening: ~opening.isin(crowded)) if crowded else F.col("path")
    deepest = F.when(F.size("path") == len(SPLIT_DEPTHS), F.get("path", F.lit(len(SPLIT_DEPTHS) - 1)))
    placed = shared.withColumn("shard", F.coalesce(F.get(roomy, F.lit(0)), deepest))
    inside, above = placed.where("shard is not null"), placed.where("shard is null")
    buckets = 1 + inside.count() // SHARD_NODES
    sums = (
        inside.select("node", "parent", "turn", "depth", "words", "n_convs", "n_children", "single", "shard")
        .groupBy(F.pmod(F.xxhash64("shard"), F.lit(buckets)))
        .applyInArrow(_sum_shard, SUMS)
        .checkpoint()
    )
    merged = sums
    level = sums.limit(0)
    for depth in sorted((r["depth"] for r in above.select("depth").distinct().collect()), reverse=True):
        below = sums.unionByName(level).where(F.col("depth") == depth + 1)
        parts = below.groupBy(F.col("parent").alias("node")).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        level = (
            above.where(F.col("depth") == depth)
            .join(parts, "node", "left")
            .select(
                "node",
                "parent",
                "depth",
                (F.coalesce("leaves", F.lit(0)) + F.col("single") + (F.col("n_children") == 0).cast("long")).alias("leaves"),
                (F.coalesce("saved", F.lit(0)) + (F.col("n_convs") - 1) * F.col("words")).alias("saved"),
            )
            .checkpoint()
        )
        merged = merged.unionByName(level)
    return merged


def pack_double_array(parent: np.ndarray, turn: np.ndarray, parents: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE of each parent and CHECK of each slot, for children given as (parent, turn) pairs without repeats.

    Parents with several children are fitted first, each into the first free
    slots that suit all its turns; the rest fill the gaps. An unused slot has
    CHECK -1.
    """
    order = np.lexsort((turn, parent))
    parent, turn = parent[order], turn[order]
    first = np.flatnonzero(np.append(True, parent[1:] != parent[:-1])[: len(parent)])
    sizes = np.diff(np.append(first, len(parent)))
    base = np.zeros(parents, np.int64)
    check, end, free = np.full(2 * len(turn) + int(turn.max(initial=0)) + 2, -1, np.int64), 0, 0
    for start, size in sorted(zip(first[sizes > 1], sizes[sizes > 1]), key=lambda x: -x[1]):
        turns = turn[start : start + size] - turn[start]
        while check[free] >= 0:
            free += 1
        window = free + np.flatnonzero(check[free : free + FIT_TRIES] < 0)
        slot = next((s for s in window if s + turns[-1] < len(check) and (check[s + turns] < 0).all()), end)
        if slot + turns[-1] + 2 > len(check):
            check = np.append(check, np.full(len(check) + turns[-1], -1))
        check[slot + turns] = parent[start]
        base[parent[start]] = slot - turn[start]
        end = max(end, slot + turns[-1] + 1)
    alone = first[sizes == 1]
    gaps = np.flatnonzero(check < 0)
    if len(gaps) < len(alone):
        gaps = np.append(gaps, np.arange(len(check), len(check) + len(alone)))
        check = np.append(check, np.full(len(alone), -1))
    gaps = gaps[: len(alone)]
    check[gaps] = parent[alone]
    base[parent[alone]] = gaps - turn[alone]
    return base, check


def _names(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "S16")


def _sum_shard(table: pa.Table) -> pa.Table:
    """Pack a shard's nodes, then walk from the deepest to the highest and add each node to its parent."""
    own, above = _names(table["node"]), _names(table["parent"])
    names, number = np.unique(np.concatenate([own, above]), return_inverse=True)
    node, parent = number[: len(own)], number[len(own) :]
    turn = np.unique(_names(table["turn"]), return_inverse=True)[1]
    base, check = pack_double_array(parent, turn, len(names))
    depth, n, words, children, single = (
        table[c].to_numpy() for c in ("depth", "n_convs", "words", "n_children", "single")
    )
    leaves, saved = np.zeros(len(names), np.int64), np.zeros(len(names), np.int64)
    leaves[node] = single + (children == 0)
    saved[node] = (n - 1) * words
    order = np.argsort(-depth, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        to = check[base[parent[rows]] + turn[rows]]
        np.add.at(leaves, to, leaves[node[rows]])
        np.add.at(saved, to, saved[node[rows]])
    return pa.table(
        {
            "node": table["node"],
            "parent": table["parent"],
            "depth": table["depth"],
            "leaves": leaves[node],
            "saved": saved[node],
        }
    )
