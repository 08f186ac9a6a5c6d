"""Groups of documents whose sets of word shingles are nearly equal.

All shingles are put in one global order, that of their hashes, and the order
is cut into fragments. Fragments serve twice:

* **Candidates.** Two linked sets differ in at most ``D`` shingles, a bound
  that follows from their sizes. Cut into more than ``D`` fragments, they must
  agree on whole fragments, so only documents with an equal fragment are
  compared. Shingles found in many documents come last in the order and are
  left out of these fragments, so a passage that many otherwise different
  documents share makes no candidates.
* **Who takes part.** The more fragments, the more of them two linked sets
  agree on. A set that shares fewer than that with all other sets together has
  no link. Most long texts share a phrase with some other text, and would else
  be chained to one group that has to be compared as a whole.
* **Overlaps.** The candidates' overlaps are counted fragment by fragment, and
  the partial counts are summed for each pair.

Sets that agree on a fragment are linked to the first of them, never to each
other. Only one document of each set of equal documents takes part.
Large candidate groups are compared in blocks, each pair of blocks in its own
task; a block reports its links as a forest, so the output is linear in its
documents although every pair is judged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiscope.llm.tables import arrow_batches, read, shuffle_partitions
from mobiscope.llm.wordhash import mix, pieces, split_words, window_hashes
from mobiscope.operators.components import connected_components
from mobiscope.sources.tables import shared_dir

CHUNK_KEYS = 500_000
# Text worked on at once; shingles and fragments take many times its size.
PIECE_BYTES = 1 << 18
# Whole texts are long, so few of them travel at once.
BATCH_ROWS = 1000
BLOCK_DOCUMENTS = 1024
BLOCK_SHINGLES = 900_000
# Up to so many short rows go to all tasks, so that the texts need no shuffle.
BROADCAST_ROWS = 500_000
FRAGMENT_COLUMNS = 2048
LEVEL_RATIO = 1.25
# A shingle is common if this share of all documents has it; so there are at most 1000 times a document's shingles.
COMMON_SHARE = 0.001


def near_duplicate_groups(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Connected groups of documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    A shingle is a run of ``words`` words, A-Z taken as a-z; a shorter text is
    one shingle, and one without words has none and links with nothing.
    Returns ``id_col, n_shingles, component_id`` with the smallest id of the
    group, one row per distinct non-null id. Of rows that share an id, any one
    may be taken, so ids should be unique.
    """
    shared_dir(docs.sparkSession)
    with arrow_batches(docs.sparkSession, BATCH_ROWS):
        return _groups(docs, words, percent, id_col, text_col)


def _groups(docs: DataFrame, words: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("text")
    )
    common = _common_shingles(texts, words)
    sets = (
        texts.mapInArrow(partial(_describe, words=words), "key long, n_shingles long, digest binary, set_id long")
        .checkpoint()
        .dropDuplicates(["key"])
    )
    fragments = partial(_fragments, words=words, percent=percent, common=common)
    classes = (
        sets.where("n_shingles > 0")
        .groupBy("digest", "n_shingles", "set_id")
        .agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("copies"))
        .join(_sets_sharing_enough(texts, fragments).withColumn("near", F.lit(True)), "set_id", "left")
        .where("near or copies > 1")
        .checkpoint()
    )
    near = classes.where("near").select("first", "n_shingles")
    chosen = texts.join(_small(near.select("first")), F.col("key") == F.col("first"), "left_semi")
    candidates = connected_components(near.select(F.col("first").alias("id")), _candidate_links(chosen, fragments))
    compared = near.join(candidates, F.col("first") == F.col("id")).select("first", "n_shingles", "component").checkpoint()
    links = _verified_links(texts, compared, words, percent)
    groups = connected_components(near.select(F.col("first").alias("id")), links)
    merged = classes.join(groups, F.col("first") == F.col("id"), "left").select(
        "digest", F.col("n_shingles").alias("size"), F.coalesce("component", "first").alias("component")
    )
    by_set = (sets["digest"] == merged["digest"]) & (F.col("n_shingles") == F.col("size"))
    return sets.join(merged, by_set, "left").select(
        F.col("key").alias(id_col), "n_shingles", F.coalesce("component", "key").alias("component_id")
    )


def _small(rows: DataFrame) -> DataFrame:
    """Short stored rows, sent to all tasks if they are few."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def near_duplicate_components(spark, tables_dir: str) -> DataFrame:
    """Per document: its number of 3-word shingles and its group at a similarity of 0.9."""
    return near_duplicate_groups(read(spark, tables_dir, "documents", "doc_id", "text"), words=3, percent=90)


def _shingles(piece: pa.RecordBatch, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, as (text number, hash) sorted by both."""
    found = split_words(piece["text"])
    hashes, counts = found.hashes(fold_case=True), found.counts()
    value, text, _ = window_hashes(hashes, found.first, words)
    for short in range(1, words):
        rows = np.flatnonzero(counts == short)
        if len(rows):
            whole = np.zeros(len(rows), np.uint64)
            for k in range(short):
                whole = mix(whole + hashes[found.first[rows] + k])
            value, text = np.append(value, whole), np.append(text, rows)
    order = np.lexsort((value, text))
    value, text = value[order], text[order]
    new = np.append(True, (value[1:] != value[:-1]) | (text[1:] != text[:-1]))[: len(value)]
    return text[new], value[new]


def _common_shingles(texts: DataFrame, words: int) -> np.ndarray:
    """Sorted hashes of shingles that are common in the corpus.

    Tasks report what is common among their own documents. Counts may miss
    documents of tasks where a shingle is rare, which changes the order of
    shingles but not which documents are found.
    """
    counted = (
        texts.select("text")
        .mapInArrow(partial(_count_common, words=words), "shingle long, n long")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= F.lit(COMMON_SHARE * texts.count()))
        .where(F.col("n") > 2)
    )
    return np.sort(np.array([r["shingle"] for r in counted.select("shingle").collect()], np.int64).view(np.uint64))


def _count_common(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    held, rows, size = [], 0, 0

    def counted() -> pa.RecordBatch:
        value, n = np.unique(np.concatenate(held), return_counts=True)
        often = (n > 1) & (n >= COMMON_SHARE * rows)
        return pa.record_batch([pa.array(value[often].view(np.int64)), pa.array(n[often])], ["shingle", "n"])

    for batch in batches:
        for piece in pieces(batch, size=PIECE_BYTES):
            held.append(_shingles(piece, words)[1])
            rows, size = rows + piece.num_rows, size + len(held[-1])
            if size >= CHUNK_KEYS:
                yield counted()
                held, rows, size = [], 0, 0
    if held:
        yield counted()


class _Levels:
    """Size classes of sets, with the number of differences a linked pair may have in each."""

    def __init__(self, percent: int, largest: int):
        self.percent, tops = percent, [1]
        while tops[-1] <= largest * 100 // percent + 1:
            tops.append(max(tops[-1] + 1, int(tops[-1] * LEVEL_RATIO)))
        self.tops = np.array(tops)
        self.differences = 2 * self.tops * (100 - percent) // (100 + percent)
        self.fragments = self.differences + 2 + self.differences // 8

    def span(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The levels at which a set meets others: its own up to that of the largest set it can link with."""
        return np.searchsorted(self.tops, sizes), np.searchsorted(self.tops, sizes * 100 // self.percent)


def _digests(text: np.ndarray, value: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Two hashes of each shingle set; zero for an empty one."""
    filled = np.flatnonzero(sizes)
    digests = np.zeros((len(sizes), 2), np.uint64)
    for k in (0, 1):
        if len(filled):
            digests[filled, k] = np.add.reduceat(mix(value + np.uint64(k)), (np.cumsum(sizes) - sizes)[filled])
    return digests


def _set_ids(digests: np.ndarray) -> np.ndarray:
    """A number of 47 bits for each set; ``_sets_sharing_enough`` uses the other bits."""
    return (digests[:, 0] >> np.uint64(64 - 47)).astype(np.int64)


def _describe(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Per text: size, digest and number of its shingle set."""
    for batch in batches:
        for piece in pieces(batch, size=PIECE_BYTES):
            text, value = _shingles(piece, words)
            sizes = np.bincount(text, minlength=piece.num_rows)
            digests = _digests(text, value, sizes)
            packed = pa.array([d.tobytes() for d in digests], pa.binary())
            yield pa.record_batch(
                [piece["key"], pa.array(sizes, pa.int64()), packed, pa.array(_set_ids(digests))],
                ["key", "n_shingles", "digest", "set_id"],
            )


def _fragments(
    batches: Iterator[pa.RecordBatch], words: int, percent: int, common: np.ndarray, count: bool = False
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hashes of the sets' fragments, as (hashes, their documents).

    With ``count``, the document's place is taken by its set: its number,
    and in the last 16 bits how many fragments it must share to have a link.
    """
    for batch in batches:
        for piece in pieces(batch, size=PIECE_BYTES):
            text, value = _shingles(piece, words)
            sizes = np.bincount(text, minlength=piece.num_rows)
            levels = _Levels(percent, int(sizes.max(initial=0)))
            owners, keys, needed = _fragment_keys(text, value, sizes, levels, common)
            names = piece["key"].to_numpy()
            if count:
                names = _set_ids(_digests(text, value, sizes)) << 16 | np.minimum(needed, 0xFFFF)
            yield keys, names[owners]


def _fragment_keys(
    text: np.ndarray, value: np.ndarray, sizes: np.ndarray, levels: _Levels, common: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, hash) for each fragment of each set at each of its levels, without common shingles.

    Linked sets agree on more fragments than both leave empty, except where a
    set leaves unusually many empty. Such sets also meet by their first
    shingles: of two sets with at most D differences, the first D + 1 of each
    have one in common.

    Third, for each set, the least number of these hashes that it shares with any set it links with.
    """
    frequent = np.isin(value, common)
    order = np.lexsort((value, frequent, text))
    value, frequent = value[order], frequent[order]
    owners, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    needed = np.full(len(sizes), np.iinfo(np.int64).max)
    low, high = levels.span(sizes)
    rank = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    for step in range(int((high - low).max(initial=-1)) + 1):
        level = low + step
        used = (sizes > 0) & (level <= high)
        level = np.where(used, level, 0)
        used &= levels.differences[level] > 0
        chosen = used[text]
        if not chosen.any():
            continue
        own, values, at = text[chosen], value[chosen], level[text[chosen]]
        leading = rank[chosen] <= levels.differences[at]
        rare = ~frequent[chosen]
        rare_own, rare_values, rare_at = own[rare], values[rare], at[rare]
        fragment = ((rare_values >> np.uint64(32)) * levels.fragments[rare_at].astype(np.uint64)) >> np.uint64(32)
        new = np.append(True, (fragment[1:] != fragment[:-1]) | (rare_own[1:] != rare_own[:-1]))[: len(fragment)]
        first = np.flatnonzero(new)
        if len(first):
            place = (rare_at[first].astype(np.uint64) << np.uint64(32)) + fragment[first]
            owners.append(rare_own[first])
            keys.append(mix(np.add.reduceat(mix(rare_values), first) + mix(place)))
        empty = levels.fragments[level] - np.bincount(rare_own[first], minlength=len(sizes))
        agreed = levels.fragments[level] - levels.differences[level] - empty
        needed[used] = np.minimum(needed, np.maximum(agreed, 1))[used]
        leading &= (used & (agreed <= 0))[own]
        owners.append(own[leading])
        keys.append(mix(values[leading] ^ mix(at[leading].astype(np.uint64))))
    return np.concatenate(owners), np.concatenate(keys), needed


def _sets_sharing_enough(texts: DataFrame, fragments: Callable) -> DataFrame:
    """``set_id`` of each set that shares as many fragments with other sets as a link takes.

    The buckets name a set once for each fragment it shares. So what they hand on grows with the shared fragments,
    not with the number of buckets, over which a set's fragments spread.
    """
    buckets = 2 * shuffle_partitions(texts.sparkSession)
    return (
        texts.mapInArrow(
            lambda batches: _deal(fragments(batches, count=True), partial(_pack_owners, buckets=buckets)),
            "bucket int, keys binary, owners binary, places binary",
        )
        .groupBy("bucket")
        .applyInArrow(lambda group: _name_sharing(group, buckets), "slot int, owners binary")
        .groupBy("slot")
        .applyInArrow(_sharing_enough, "set_id long")
    )


def _pack_owners(held: list[tuple[np.ndarray, np.ndarray]], buckets: int) -> pa.RecordBatch:
    """One row per bucket: half of each key, the distinct owners, and each key's place among these.

    Keys that are equal in the half and the bucket are taken for equal, which at most lets a set take part in vain.
    """
    keys, owners = (np.concatenate(x) for x in zip(*held))
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    halves, owners, rows = (keys[order] >> np.uint64(32)).astype(np.uint32), owners[order], []
    for b, (i, j) in enumerate(zip(cuts, cuts[1:])):
        names, places = np.unique(owners[i:j], return_inverse=True)
        rows.append((b, halves[i:j].tobytes(), names.tobytes(), places.astype(_place_type(len(names))).tobytes()))
    types = [pa.int32(), *[pa.binary()] * 3]
    return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), types)], ["bucket", "keys", "owners", "places"])


def _name_sharing(table: pa.Table, slots: int) -> pa.Table:
    """The owner of each key in a bucket that another owner has too, in one row per group of sets."""
    keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint32)
    owners = np.concatenate([_read_owners(*x) for x in zip(table["owners"].to_pylist(), table["places"].to_pylist())])
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    same = keys[1:] == keys[:-1]
    new = np.append(True, ~same | (owners[1:] != owners[:-1]))[: len(keys)]
    keys, owners = keys[new], owners[new]
    same = keys[1:] == keys[:-1]
    # In order, since equal neighbours take little room in a shuffle.
    shared = np.sort(owners[(np.append(same, False) | np.append(False, same))[: len(keys)]])
    return _by_slot((shared >> 16) % slots, shared, slots, "owners")


def _sharing_enough(table: pa.Table) -> pa.Table:
    """The sets that are named as often as a link takes."""
    owners, n = np.unique(np.frombuffer(b"".join(table["owners"].to_pylist()), np.int64), return_counts=True)
    return pa.table({"set_id": np.unique(owners[n >= (owners & 0xFFFF)] >> 16)})


def _by_slot(slot: np.ndarray, values: np.ndarray, slots: int, name: str) -> pa.Table:
    """One row per slot that has values, with these as bytes."""
    order = np.argsort(slot, kind="stable")
    cuts = np.searchsorted(slot[order], np.arange(slots + 1))
    rows = [(n, values[order[i:j]].tobytes()) for n, (i, j) in enumerate(zip(cuts, cuts[1:])) if j > i]
    return pa.table({"slot": pa.array([r[0] for r in rows], pa.int32()), name: pa.array([r[1] for r in rows], pa.binary())})


def _candidate_links(texts: DataFrame, fragments: Callable) -> DataFrame:
    """Links from each document to the first one that has an equal fragment, as ``src, dst``."""
    buckets = 2 * shuffle_partitions(texts.sparkSession)
    return (
        texts.mapInArrow(
            lambda batches: _deal(fragments(batches), partial(_pack_keys, buckets=buckets)),
            "bucket int, keys binary, owners binary, places binary, links binary",
        )
        .groupBy("bucket")
        .applyInArrow(lambda group: _link_to_first(group, buckets), "slot int, links binary")
        .groupBy("slot")
        .applyInArrow(_distinct_links, "src long, dst long")
    )


def _first_owners(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct key with its smallest owner, and the links (owner, smallest owner) of the others."""
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    least = owners[new][np.cumsum(new) - 1] if len(keys) else owners
    links = np.stack([owners, least], axis=1)[owners != least]
    return keys[new], owners[new], np.unique(links, axis=0)


def _deal(met: Iterator[tuple[np.ndarray, np.ndarray]], pack: Callable) -> Iterator[pa.RecordBatch]:
    """Pack the keys and their owners chunk by chunk."""
    held, count = [], 0
    for keys, owners in met:
        held.append((keys, owners))
        count += len(keys)
        if count >= CHUNK_KEYS:
            yield pack(held)
            held, count = [], 0
    if count:
        yield pack(held)


def _pack_keys(held: list[tuple[np.ndarray, np.ndarray]], buckets: int) -> pa.RecordBatch:
    """Settle equal keys within a chunk. One row per bucket: its keys, its distinct owners, and each key's place among these."""
    keys, owners, links = _first_owners(*(np.concatenate(x) for x in zip(*held)))
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows = []
    for b, (i, j) in enumerate(zip(cuts, cuts[1:])):
        names, places = np.unique(owners[order[i:j]], return_inverse=True)
        packed = (keys[order[i:j]], names, places.astype(_place_type(len(names))), links[b::buckets])
        rows.append((b, *(x.tobytes() for x in packed)))
    types = [pa.int32(), *[pa.binary()] * 4]
    return pa.record_batch(
        [pa.array(x, t) for x, t in zip(zip(*rows), types)], ["bucket", "keys", "owners", "places", "links"]
    )


def _place_type(count: int) -> type:
    return np.uint16 if count <= 1 << 16 else np.uint32


def _read_owners(owners: bytes, places: bytes) -> np.ndarray:
    names = np.frombuffer(owners, np.int64)
    return names[np.frombuffer(places, _place_type(len(names)))]


def _read_links(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(-1, 2)


def _link_to_first(table: pa.Table, slots: int) -> pa.Table:
    """The links of a bucket, in one row per group of documents."""
    keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64)
    owners = np.concatenate([_read_owners(*x) for x in zip(table["owners"].to_pylist(), table["places"].to_pylist())])
    links = np.unique(np.concatenate([_read_links(table["links"]), _first_owners(keys, owners)[2]]), axis=0)
    return _by_slot(links[:, 0] % slots, links, slots, "links")


def _distinct_links(table: pa.Table) -> pa.Table:
    links = np.unique(_read_links(table["links"]), axis=0)
    return pa.table({"src": links[:, 0], "dst": links[:, 1]})


def _blocks() -> F.Column:
    """How many blocks a group of sets needs."""
    needed = F.greatest(F.count(F.lit(1)) / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)
    return F.ceil(needed).cast("int").alias("blocks")


def _verified_links(texts: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between different sets of one candidate group that are similar enough, as a forest per block pair.

    The sizes of linked sets differ by a bounded ratio. So a group that needs
    several blocks is first cut into bands of sizes, and a set meets its own
    band and the next smaller one. The blocks receive texts, since these take less
    room in a shuffle than their shingles' hashes.
    """
    sizes = classes.groupBy(F.col("component").alias("group")).agg(F.count(F.lit(1)).alias("sets"), _blocks())
    band = F.floor(F.log("n_shingles") / (1.0001 * math.log(100 / min(percent, 99)))).cast("int")
    banded = classes.join(sizes.where("sets > 1"), F.col("component") == F.col("group")).select(
        "first", "group", "n_shingles", F.explode(F.when(F.col("blocks") > 1, F.array(band, band - 1)).otherwise(F.array(F.lit(-2)))).alias("band")
    )
    compared = (
        banded.join(banded.groupBy("group", "band").agg(_blocks()), ["group", "band"])
        .groupBy("first", "group")
        .agg(F.collect_list(F.struct("band", "blocks")).alias("bands"))
        .checkpoint()
    )
    return (
        texts.join(_small(compared), F.col("key") == F.col("first"))
        .select("key", "group", "text", F.inline("bands"))
        .withColumn("own", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy("group", "band", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
        .applyInArrow(lambda group: _compare(group, words, percent), "src long, dst long")
    )


def _compare(table: pa.Table, words: int, percent: int) -> pa.Table:
    """Judge every pair of the group's documents by the sum of their overlaps in each fragment."""
    keys, rows = np.unique(table["key"].to_numpy(), return_index=True)
    values, sizes = [], []
    for batch in table.select(["text"]).take(pa.array(rows)).to_batches():
        for piece in pieces(batch, size=PIECE_BYTES):
            text, value = _shingles(piece, words)
            values.append(value)
            sizes.append(np.bincount(text, minlength=piece.num_rows))
    sizes = np.concatenate(sizes)
    # Only the numbers of the shingles are kept, not their hashes.
    column, count = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)[1:]
    shared = count[column] > 1
    rows = np.repeat(np.arange(len(keys)), sizes)[shared]
    column = (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    overlap = np.zeros((len(keys), len(keys)), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, FRAGMENT_COLUMNS):
        a, b = np.searchsorted(column, [start, start + FRAGMENT_COLUMNS])
        fragment = np.zeros((len(keys), FRAGMENT_COLUMNS), np.float32)
        fragment[rows[a:b], column[a:b] - start] = 1
        overlap += fragment @ fragment.T
    overlap = overlap.astype(np.int64)
    union = sizes[:, None] + sizes[None, :] - overlap
    linked = (100 * overlap >= percent * union) | np.eye(len(keys), dtype=bool)
    label = np.argsort(np.argsort(keys))
    while True:
        spread = np.where(linked, label[None, :], len(keys)).min(axis=1)
        if np.array_equal(spread, label):
            break
        label = spread
    least = np.sort(keys)[label]
    return pa.table({"src": keys[least != keys], "dst": least[least != keys]})
