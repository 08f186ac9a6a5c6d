"""Removal of passages that already occur earlier in the corpus.

Every run of ``width`` consecutive words gets a Rabin-Karp hash. The hashes
are dealt to buckets, where equal ones meet; all but the earliest occurrence
(by document id, then position) are repeats. The repeats of a document merge
into maximal intervals, whose words are cut out.

A document is known by its id and a version: 0 as a rule, and a hash of the text
where several rows share the id. Rows equal in both are copies: they are judged
once, and of all but one every window is a repeat.

What travels is one hash of 8 bytes per window plus about 2 bytes for its
place, packed by column. A scan task settles repeats among its own rows first
and sends each distinct hash once per chunk, so a passage found in a third of
all documents puts no more than one entry per chunk into a bucket.

Two different windows are taken for equal if their 64-bit hashes agree, which
is expected for one pair in 1.8e19.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mobiscope.llm.tables import read, shuffle_partitions
from mobiscope.llm.wordhash import pieces, split_words, window_hashes

CHUNK_WINDOWS = 2_000_000
NO_ID = -(2**63)
ID_SLOTS = 1 << 20

_DEALT = "bucket int, hashes binary, docs binary, versions binary, counts binary, starts binary, repeats binary"
_RESULT = "key long, text string, n_words long, n_removed long, removed array<struct<start:int,stop:int>>"


def remove_repeated_passages(docs: DataFrame, width: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every word that lies in a window of ``width`` words occurring earlier.

    Returns ``id_col, text, n_words, n_removed, removed``: the kept words joined
    by one space, and the removed intervals of word numbers (stop exclusive).
    Windows are judged on the input. A null text counts as empty; a null id
    comes before all others. Rows that share an id are documents of their own, in the
    order of a hash of their texts. Other columns are ignored.
    """
    buckets = 2 * shuffle_partitions(docs.sparkSession)
    keyed = _with_versions(
        docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("key"), F.col(text_col).alias("text"))
    )
    repeats = (
        keyed.drop("copy")
        .mapInArrow(partial(_deal_windows, width=width, buckets=buckets), _DEALT)
        .groupBy("bucket")
        .applyInArrow(lambda group: _find_repeats(group, buckets), "slot int, docs binary, versions binary, starts binary, sizes binary")
        .groupBy("slot")
        .applyInArrow(_merge_spans, "key long, version long, spans array<int>")
    )
    cut = keyed.join(repeats, ["key", "version"], "left").mapInArrow(partial(_cut, width=width), _RESULT)
    return cut.select(
        F.when(F.col("key") != NO_ID, F.col("key")).alias(id_col), "text", "n_words", "n_removed", "removed"
    )


def _with_versions(keyed: DataFrame) -> DataFrame:
    """Add ``version``, a hash of the text where several rows share an id, else 0, and ``copy``, counted from 1.

    Such ids are remembered by a bit each in a table of fixed size. Others that meet
    the same bit get a hash too, which takes space but changes no result.
    """
    slot = F.pmod(F.xxhash64("key"), F.lit(ID_SLOTS)).cast("int")
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    bits = np.zeros(ID_SLOTS, np.uint8)
    bits[[row["slot"] for row in shared.select(slot.alias("slot")).distinct().collect()]] = 1
    if not bits.any():
        return keyed.withColumns({"version": F.lit(0).cast("long"), "copy": F.lit(1)})
    table = keyed.sparkSession.sparkContext.broadcast(np.packbits(bits))

    def marked(slots: pa.Array) -> pa.Array:
        at = slots.to_numpy()
        return pa.array((table.value[at >> 3] >> (7 - (at & 7)) & 1).astype(bool))

    version = F.when(F.arrow_udf(marked, "boolean")(slot), F.xxhash64("text")).otherwise(F.lit(0))
    copies = Window.partitionBy("key", "version").orderBy("version")
    return keyed.withColumn("version", version).withColumn("copy", F.row_number().over(copies))


def repeated_passages_removed(spark, tables_dir: str) -> DataFrame:
    """Per document: words, words removed as repeats of 20-word windows, and a hash of the kept text."""
    cut = remove_repeated_passages(read(spark, tables_dir, "documents", "doc_id", "text"))
    return cut.select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def _planes(values: np.ndarray) -> bytes:
    """The bytes of an integer array by significance, so that equal high bytes compress."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _deal_windows(batches: Iterator[pa.RecordBatch], width: int, buckets: int) -> Iterator[pa.RecordBatch]:
    chunk, held, rows = [], 0, 0
    for batch in batches:
        for piece in pieces(batch):
            words = split_words(piece["text"])
            hashes, text, start = window_hashes(words.hashes(), words.first, width)
            ids = np.stack([piece["key"].to_numpy(), piece["version"].to_numpy()], axis=1)
            chunk.append((hashes, ids, (text + rows).astype(np.int32), start.astype(np.uint32)))
            held, rows = held + len(hashes), rows + len(ids)
            if held >= CHUNK_WINDOWS:
                yield _pack(chunk, buckets)
                chunk, held, rows = [], 0, 0
    if held:
        yield _pack(chunk, buckets)


def _pack(chunk: list[tuple[np.ndarray, ...]], buckets: int) -> pa.RecordBatch:
    """One row per bucket with the first window of each hash; the chunk's own repeats go along in one row."""
    hashes, ids, rows, starts = (np.concatenate(x) for x in zip(*chunk))
    chunk.clear()
    ids, first, number = _numbered(ids)
    docs = number[rows]
    if len(ids) < len(number):
        own = first[docs] == rows
        hashes, docs, starts = hashes[own], docs[own], starts[own]
    if np.any(docs[1:] < docs[:-1]):
        order = np.lexsort((starts, docs))
        hashes, docs, starts = hashes[order], docs[order], starts[order]
    order = np.argsort(hashes, kind="stable")
    again = np.zeros(len(hashes), bool)
    again[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
    repeats = _spans(docs[again], starts[again])
    repeats = np.concatenate([ids[repeats[:, 0]], repeats[:, 1:]], axis=1)
    hashes, docs, starts = hashes[~again], docs[~again], starts[~again]
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows = []
    for b, (i, j) in enumerate(zip(cuts, cuts[1:])):
        if j > i:
            own = order[i:j]
            first = np.flatnonzero(np.append(True, np.diff(docs[own]) != 0))
            gaps = np.diff(starts[own], prepend=np.uint32(0))
            gaps[first] = starts[own][first]
            sizes = np.diff(np.append(first, len(own))).astype(np.uint32)
            keys, versions = ids[docs[own][first]].T
            keys, versions = _planes(np.diff(keys, prepend=0)), _planes(np.ascontiguousarray(versions))
            rows.append((b, hashes[own].tobytes(), keys, versions, _planes(sizes), _planes(gaps), None))
    if len(repeats):
        rows.append((int(repeats[0, 0]) % buckets, *[None] * 5, repeats.tobytes()))
    types = [pa.int32(), *[pa.binary()] * 6]
    names = ["bucket", "hashes", "docs", "versions", "counts", "starts", "repeats"]
    return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)


def _numbered(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows of (id, version) in order, where each occurs first, and the number of each row's own."""
    order = np.lexsort((ids[:, 1], ids[:, 0]))
    ranked = ids[order]
    new = np.append(True, (ranked[1:] != ranked[:-1]).any(axis=1))[: len(ids)]
    number = np.empty(len(ids), np.int32)
    number[order] = np.cumsum(new) - 1
    return ranked[new], order[new], number


def _spans(docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Rows of (document, first start, last start + 1) for runs of successive window starts, from sorted pairs."""
    starts = starts.astype(np.int64)
    first = np.flatnonzero(np.append(True, (np.diff(docs) != 0) | (np.diff(starts) != 1))[: len(docs)])
    last = np.append(first[1:], len(docs)) - 1
    return np.stack([docs[first], starts[first], starts[last] + 1], axis=1) if len(docs) else np.zeros((0, 3), np.int64)


def _find_repeats(table: pa.Table, slots: int) -> pa.Table:
    """The windows of a bucket whose hash also occurs earlier, as spans, in one row per group of documents."""
    hashes, ids, docs, starts, spans, known = [], [], [], [], [np.zeros((0, 4), np.int64)], 0
    for row in table.to_pylist():
        if row["repeats"] is not None:
            spans.append(np.frombuffer(row["repeats"], np.int64).reshape(-1, 4))
            continue
        sizes = _from_planes(row["counts"], np.uint32).astype(np.int64)
        gaps = _from_planes(row["starts"], np.uint32).astype(np.int64)
        total = np.cumsum(gaps)
        first = np.cumsum(sizes) - sizes
        hashes.append(np.frombuffer(row["hashes"], np.uint64))
        ids.append(_read_ids(row))
        docs.append(np.repeat(np.arange(known, known + len(sizes), dtype=np.int32), sizes))
        known += len(sizes)
        starts.append(total - np.repeat(total[first] - gaps[first], sizes))
    if hashes:
        ids, _, number = _numbered(np.concatenate(ids))
        hashes, docs, starts = np.concatenate(hashes), number[np.concatenate(docs)], np.concatenate(starts)
        order = np.argsort(hashes)
        ranked = hashes[order]
        same = ranked[1:] == ranked[:-1]
        shared = order[np.append(same, False) | np.append(False, same)]
        shared = shared[np.lexsort((starts[shared], docs[shared], hashes[shared]))]
        one, other = shared[:-1], shared[1:]
        # A window that copies of a document sent from several tasks is still one window.
        apart = (docs[one] != docs[other]) | (starts[one] != starts[other])
        later = other[(hashes[one] == hashes[other]) & apart]
        later = later[np.lexsort((starts[later], docs[later]))]
        repeats = _spans(docs[later], starts[later])
        spans.append(np.concatenate([ids[repeats[:, 0]], repeats[:, 1:]], axis=1))
    found = np.concatenate(spans)
    slot = (found[:, 0] + found[:, 1]) % slots
    order = np.lexsort((found[:, 2], found[:, 1], found[:, 0], slot))
    found, slot = found[order], slot[order]
    cuts = np.searchsorted(slot, np.arange(slots + 1))
    rows = [(n, *_pack_spans(found[i:j])) for n, (i, j) in enumerate(zip(cuts, cuts[1:])) if j > i]
    columns = list(zip(*rows)) or [[]] * 5
    types = [pa.int32(), *[pa.binary()] * 4]
    return pa.table([pa.array(x, t) for x, t in zip(columns, types)], ["slot", "docs", "versions", "starts", "sizes"])


def _read_ids(row: dict) -> np.ndarray:
    return np.stack([np.cumsum(_from_planes(row["docs"], np.int64)), _from_planes(row["versions"], np.int64)], axis=1)


def _pack_spans(spans: np.ndarray) -> tuple[bytes, ...]:
    keys, versions, starts, stops = np.ascontiguousarray(spans.T)
    sizes = (stops - starts).astype(np.uint32)
    return _planes(np.diff(keys, prepend=0)), _planes(versions), _planes(starts.astype(np.uint32)), _planes(sizes)


def _merge_spans(table: pa.Table) -> pa.Table:
    """One row per document with all its spans, overlapping and neighbouring ones joined."""
    ids, spans = [], []
    for row in table.to_pylist():
        starts = _from_planes(row["starts"], np.uint32).astype(np.int64)
        ids.append(_read_ids(row))
        spans.append(np.stack([starts, starts + _from_planes(row["sizes"], np.uint32)], axis=1))
    ids, _, docs = _numbered(np.concatenate(ids))
    # Documents are laid out one after the other, so that the furthest stop so far never reaches into the next one.
    found = np.concatenate(spans) + (docs.astype(np.int64) << 32)[:, None]
    found = found[np.argsort(found[:, 0])]
    reach = np.maximum.accumulate(found[:, 1])
    first = np.flatnonzero(np.append(True, found[1:, 0] > reach[:-1]))
    last = np.append(first[1:], len(found)) - 1
    owner = found[first, 0] >> 32
    offsets = np.searchsorted(owner, np.arange(len(ids) + 1)) * 2
    values = (np.stack([found[first, 0], reach[last]], axis=1) - (owner << 32)[:, None]).ravel()
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))
    return pa.table({"key": ids[:, 0], "version": ids[:, 1], "spans": lists})


def _cut(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch):
            yield _cut_piece(piece, width)


def _cut_piece(piece: pa.RecordBatch, width: int) -> pa.RecordBatch:
    words = split_words(piece["text"])
    spans = piece["spans"]
    rows = np.repeat(np.arange(len(spans)), np.diff(_list_offsets(spans)) // 2)
    ends = spans.flatten().to_numpy().astype(np.int64).reshape(-1, 2)
    depth = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(depth, words.first[rows] + ends[:, 0], 1)
    np.add.at(depth, np.minimum(words.first[rows] + ends[:, 1] + width - 1, words.first[rows + 1]), -1)
    text = np.repeat(np.arange(piece.num_rows), words.counts())
    copied_whole = (piece["copy"].to_numpy() > 1) & (words.counts() >= width)
    cut = (np.cumsum(depth[:-1]) > 0) | copied_whole[text]

    kept = np.flatnonzero(~cut)
    more = np.append(text[kept][1:] == text[kept][:-1], False)[: len(kept)]
    edge = np.zeros(len(words.data) + 1, np.int8)
    edge[words.start[kept]] += 1
    edge[words.end[kept]] -= 1
    copied = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    gaps = words.end[kept[more]]
    data = words.data.copy()
    data[gaps] = 0x20
    copied[gaps] = True
    ends_at = np.append(0, np.cumsum(_byte_lengths(words, kept, more, text, piece.num_rows)))
    texts = pa.StringArray.from_buffers(
        piece.num_rows, pa.py_buffer(ends_at.astype(np.int32)), pa.py_buffer(data[copied])
    )

    step = np.diff(np.concatenate(([0], cut.view(np.int8), [0])))
    breaks = words.first[1:-1]
    inner = breaks[(breaks > 0) & (breaks < len(cut))]
    inner = np.unique(inner[cut[inner] & cut[inner - 1]])
    begin = np.sort(np.concatenate((np.flatnonzero(step == 1), inner)))
    stop = np.sort(np.concatenate((np.flatnonzero(step == -1), inner)))
    owner = text[begin]
    removed = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(owner, np.arange(piece.num_rows + 1)), pa.int32()),
        pa.StructArray.from_arrays(
            [pa.array(x - words.first[owner], pa.int32()) for x in (begin, stop)], ["start", "stop"]
        ),
    )
    counts = words.counts()
    return pa.record_batch(
        [
            piece["key"],
            texts,
            pa.array(counts, pa.int64()),
            pa.array(np.bincount(text[cut], minlength=piece.num_rows), pa.int64()),
            removed,
        ],
        ["key", "text", "n_words", "n_removed", "removed"],
    )


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Offsets of the values in ``lists.flatten()``; a null list has none."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    return np.append(0, np.cumsum(sizes))


def _byte_lengths(words, kept, more, text, rows) -> np.ndarray:
    """Bytes of each text's kept words with one space between them."""
    sizes = words.end[kept] - words.start[kept] + more
    return np.bincount(text[kept], weights=sizes, minlength=rows).astype(np.int64)
