"""Groups of documents whose SimHash fingerprints differ in few bits.

A fingerprint has 64 bits. Only distinct fingerprints are compared, so copies
cost nothing. They are compared in three steps:

* **Meeting.** The bits are cut into blocks. Two fingerprints that differ in at
  most ``D`` bits agree on all but ``D`` blocks, so they meet in a group of
  fingerprints that agree there. Members of a crowded group meet again in
  smaller groups, which agree on more bits; in the last layout, the number of
  free bits bounds a group, whatever the data.
* **Pivot table.** In a group, the distances of every fingerprint to fixed
  reference fingerprints are computed once. By the triangle inequality, a pair
  whose distances to any reference differ by more than ``D`` can't link.
* **Verifying.** The pairs left are compared bit by bit.

A task reports its links as a forest, so its output is linear in its input.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiscope.llm.tables import read
from mobiscope.llm.wordhash import mix
from mobiscope.operators.components import connected_components
from mobiscope.sources.tables import shared_dir

SEED = 42
PART_BYTES = 1 << 20
REFERENCES = mix(np.arange(1, 17, dtype=np.uint64))
# Blocks beyond the number of differing bits, for the first layout and for those of crowded groups.
AGREEING_BLOCKS = (2, 4, 8, 12)
CROWDED = 4096
BUCKET_ROWS = 1_000_000
HELD_PAIRS = 1_000_000
_SEPARATOR = re.compile(rb"[\x20\x09-\x0D]")


def fingerprint_groups(
    docs: DataFrame, words: int = 5, bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Connected groups of documents whose fingerprints differ in at most ``bits`` bits.

    A text's shingles are its runs of ``words`` words, A-Z taken as a-z, repeats
    included; a shorter text is one shingle. A bit of the fingerprint is set if
    it is set in over half of the shingles' hashes. Null and wordless texts have
    fingerprint zero.

    Returns one row per row of ``docs``: ``id_col``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id of the group. A null id is
    never the smallest; a group without any other id has a null one.
    """
    shared_dir(docs.sparkSession)
    marked = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(partial(_fingerprints, words=words), "id long, print long")
        .checkpoint()
    )
    prints = marked.groupBy("print").agg(F.min("id").alias("first")).checkpoint()
    groups = connected_components(prints.select(F.col("print").alias("id")), close_pairs(prints.select("print"), bits))
    members = prints.join(groups.withColumnRenamed("id", "print"), "print")
    least = members.groupBy("component").agg(F.min("first").alias("component_id"))
    named = members.join(least, "component").select("print", "component_id")
    return marked.join(named, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def simhash_components(spark, tables_dir: str) -> DataFrame:
    """Per document: its fingerprint of 4-word shingles and its group at four or fewer differing bits."""
    return fingerprint_groups(read(spark, tables_dir, "documents", "doc_id", "text"), words=4, bits=4)


def _word_parts(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in lists of bounded size."""
    start = 0
    while start < len(text):
        gap = _SEPARATOR.search(text, start + PART_BYTES)
        stop = gap.start() if gap else len(text)
        yield text[start:stop].lower().split()
        start = stop


def fingerprint(text: bytes, words: int) -> int:
    """The fingerprint of one text in UTF-8."""
    set_bits, total, held = np.zeros(64, np.int64), 0, []

    def add(shingles: Iterator[bytes]) -> None:
        nonlocal set_bits, total
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], ">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
        total += len(hashes)

    for part in _word_parts(text):
        held += part
        if len(held) >= words:
            add(map(b" ".join, zip(*(held[k:] for k in range(words)))))
            held = held[len(held) - words + 1 :]
    if held and not total:
        add(iter([b" ".join(held)]))
    return int.from_bytes(np.packbits(2 * set_bits > total).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [fingerprint(t.as_py().encode() if t.is_valid else b"", words) for t in batch["text"]]
        yield pa.record_batch([batch["id"], pa.array(np.array(prints, np.uint64).view(np.int64))], ["id", "print"])


def _agreement_masks(blocks: int, bits: int) -> list[int]:
    """Masks of all choices of ``blocks - bits`` blocks out of ``blocks``, as signed 64-bit numbers."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    block = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return np.array([sum(c) for c in combinations(block, blocks - bits)], np.uint64).view(np.int64).tolist()


def close_pairs(prints: DataFrame, bits: int) -> DataFrame:
    """Links ``src, dst`` that connect all distinct values of ``print`` differing in at most ``bits`` bits."""
    found = None
    for more in AGREEING_BLOCKS:
        masks = F.array(*map(F.lit, _agreement_masks(bits + more, bits)))
        met = prints.select("print", F.explode(masks).alias("mask")).withColumn(
            "shared", F.col("print").bitwiseAND(F.col("mask"))
        )
        sizes = met.groupBy("mask", "shared").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        groups = met.join(sizes, ["mask", "shared"]).checkpoint()
        limit = CROWDED if more != AGREEING_BLOCKS[-1] else 1 << 62
        small = groups.where(F.col("n") <= limit)
        buckets = 1 + small.count() // BUCKET_ROWS
        bucket = F.pmod(F.xxhash64("mask", "shared"), F.lit(buckets))
        links = small.groupBy(bucket).applyInArrow(lambda held: _link_close(held, bits), "src long, dst long")
        found = links if found is None else found.unionByName(links)
        prints = groups.where(F.col("n") > limit).select("print").distinct().checkpoint()
        if prints.isEmpty():
            break
    return found


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the trees of linked members; every member points to the first one of its tree."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        if not apart.any():
            return root
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(root, root[root]):
            root = root[root]


def _link_close(table: pa.Table, bits: int) -> pa.Table:
    """Compare each member of a group with the next, the second next and so on, for all groups of a bucket at once."""
    mask, shared = table["mask"].to_numpy(), table["shared"].to_numpy()
    order = np.lexsort((shared, mask))
    mask, shared = mask[order], shared[order]
    group = np.cumsum(np.append(False, (mask[1:] != mask[:-1]) | (shared[1:] != shared[:-1])))
    prints = table["print"].to_numpy()[order].view(np.uint64)
    pivots = [np.bitwise_count(prints ^ r).astype(np.int8) for r in REFERENCES]
    root, at, held = np.arange(len(prints)), np.arange(len(prints)), []
    for step in count(1):
        at = at[: np.searchsorted(at, len(prints) - step)]
        at = at[group[at] == group[at + step]]
        if not len(at):
            break
        near = at[root[at] != root[at + step]]
        for distance in pivots:
            near = near[np.abs(distance[near] - distance[near + step]) <= bits]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= bits]
        held.append((near, near + step))
        if sum(len(a) for a, _ in held) > HELD_PAIRS:
            root, held = _merge(root, *map(np.concatenate, zip(*held))), []
    if held:
        root = _merge(root, *map(np.concatenate, zip(*held)))
    linked = np.flatnonzero(root != np.arange(len(root)))
    return pa.table({"src": prints[linked].view(np.int64), "dst": prints[root[linked]].view(np.int64)})
