"""Vectorised hashes of words and of runs of words, over Arrow text columns.

Words are what lies between the ASCII white space characters (space and
U+0009 to U+000D). A word's hash is a polynomial of its UTF-8 bytes; the hash
of ``k`` consecutive words is a polynomial of their word hashes (Rabin-Karp),
evaluated for all starts at once by doubling. All arithmetic is modulo 2**64.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2 << 20
SEPARATORS = [0x20, *range(0x09, 0x0E)]
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _byte_codes(fold_case: bool) -> np.ndarray:
    """A 64-bit code for each byte value; 0 for separators."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    if fold_case:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[SEPARATORS] = 0
    return codes


_CODES = {fold: _byte_codes(fold) for fold in (False, True)}
_IS_SEPARATOR = np.isin(np.arange(256), SEPARATORS)
# The C library's call to return freed memory to the system; only glibc has it.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", lambda keep: None)


@dataclass
class Words:
    """The words of several texts, one after the other.

    ``start`` and ``end`` are byte positions in ``data``; the words of text
    ``i`` are those from ``first[i]`` up to ``first[i + 1]``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A hash of each word; ``fold_case`` takes A-Z as a-z."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        begin, stop = self.start[0], self.end[-1]
        offset = np.arange(begin, stop) - np.repeat(self.start, np.diff(np.append(self.start, stop)))
        powers = np.cumprod(np.full(int(offset.max()) + 1, _ODD))
        terms = _CODES[fold_case][self.data[begin:stop]] * powers[offset]
        return mix(np.add.reduceat(terms, self.start - begin))


def split_words(texts: pa.Array) -> Words:
    """Find the words of each text; a null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~_IS_SEPARATOR[data]
    before = np.concatenate(([False], inside))
    edges = offsets[offsets < len(data)]
    begins = inside & ~before[:-1]
    begins[edges] = inside[edges]
    after = np.concatenate((inside, [False]))[1:]
    ends = inside & ~after
    last = edges[edges > 0] - 1
    ends[last] = inside[last]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def window_hashes(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words that lie within one text.

    Returns the hashes, the number of each run's text and the run's first word
    counted from the start of that text.
    """
    counts = np.diff(first)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes)) - np.repeat(first[:-1], counts)
    full = np.flatnonzero(place + width <= np.repeat(counts, counts))
    total, done, run, length = np.zeros(len(full), np.uint64), 0, hashes, 1
    while done < width:
        shift = np.uint64(pow(int(_ODD), length, 1 << 64))
        if width & length:
            total = total * shift + run[full + done]
            done += length
        run = run[: max(len(run) - length, 0)] * shift + run[length:]
        length *= 2
    return mix(total), text[full], place[full]


def pieces(
    batch: pa.RecordBatch, column: str = "text", size: int = PIECE_BYTES, rows: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of whole rows with about ``size`` bytes of text each, and ``rows`` rows at most.

    After the last slice, the memory of earlier batches is given back.
    """
    lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths, dtype=np.int64) // size
    cuts = {0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows}
    cuts = sorted(cuts | set(range(0, batch.num_rows, rows or batch.num_rows or 1)))
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)
    return_freed_memory()


def return_freed_memory() -> None:
    """Give back what Arrow and the C library keep of freed memory, since Spark keeps Python workers alive between stages."""
    pa.default_memory_pool().release_unused()
    _trim(0)
