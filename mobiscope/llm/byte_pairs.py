"""Byte-pair merging shared by token counting and token encoding."""

from __future__ import annotations

import base64
import heapq
import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import lru_cache

import regex

from mobiscope.llm.wordhash import return_freed_memory

# How a text is cut into pieces before merging: words (tried first, as most are), numbers, contractions, other signs, white space.
PIECES = regex.compile(
    r""" ?\p{L}+| ?\p{N}+|'s|'t|'re|'ve|'m|'ll|'d| ?[^\p{White_Space}\p{L}\p{N}]+"""
    r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
)


def merge(piece: bytes, rank_of: Callable[[bytes, bytes], int | None]) -> list[bytes]:
    """Join neighbouring parts of ``piece``, lowest rank and then leftmost first, until no pair has a rank.

    A heap holds the ranked pairs, so long pieces take n log n steps.
    """
    parts: list[bytes | None] = [piece[i : i + 1] for i in range(len(piece))]
    after = list(range(1, len(parts) + 1))
    before = list(range(-1, len(parts) - 1))
    heap = []
    for i in range(len(parts) - 1):
        if (rank := rank_of(parts[i], parts[i + 1])) is not None:
            heap.append((rank, i, parts[i], parts[i + 1]))
    heapq.heapify(heap)
    while heap:
        _, i, left, right = heapq.heappop(heap)
        j = after[i]
        if parts[i] != left or j == len(parts) or parts[j] != right:
            continue
        parts[i], parts[j], k = left + right, None, after[j]
        after[i] = k
        if k < len(parts):
            before[k] = i
            if (rank := rank_of(parts[i], parts[k])) is not None:
                heapq.heappush(heap, (rank, i, parts[i], parts[k]))
        h = before[i]
        if h >= 0 and (rank := rank_of(parts[h], parts[i])) is not None:
            heapq.heappush(heap, (rank, h, parts[h], parts[i]))
    return [p for p in parts if p is not None]


@dataclass(frozen=True)
class MergeTable:
    """Merges of a tokenizer file: ``ranks`` by pair, the vocabulary's byte strings and its special strings."""

    ranks: dict[tuple[bytes, bytes], int]
    vocabulary: list[bytes]
    special: list[str]

    def merge(self, piece: bytes) -> list[bytes]:
        return merge(piece, lambda a, b: self.ranks.get((a, b)))


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the file, by letter.

    Printable Latin-1 characters stand for themselves, the other bytes for the letters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def read_merge_table(content: str) -> MergeTable:
    """Parse the JSON file of a byte-level BPE tokenizer."""
    config = json.loads(content)
    if (config["pre_tokenizer"] or {}).get("type") != "ByteLevel" or config["normalizer"]:
        raise ValueError("only byte-level tokenizers without normalizer are supported")
    letters = byte_letters()
    special = [t["content"] for t in config["added_tokens"]]
    as_bytes = {w: bytes(letters[c] for c in w) for w in config["model"]["vocab"] if w not in special}
    pairs = [m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]]
    ranks = {(as_bytes[a], as_bytes[b]): i for i, (a, b) in enumerate(pairs)}
    return MergeTable(ranks, list(as_bytes.values()), special)


@lru_cache(maxsize=2)
def read_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file: a base64 token and its id on each line."""
    return {base64.b64decode(t): int(i) for t, i in (line.split() for line in content.splitlines() if line)}


class Remembered(dict):
    """Results of ``compute`` by argument, at most ``limit`` of them; those not used for longest are forgotten."""

    def __init__(self, compute: Callable, limit: int = 400_000):
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.limit // 2:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value

    def prepare(self, keys: set, compute_all: Callable[[list], Iterable]) -> None:
        """Work out what is not remembered for ``keys``, all together. Then all of them are at hand, also if above the limit."""
        absent = [k for k in keys if k not in self]
        results = {k: self.older[k] for k in absent if k in self.older}
        missing = [k for k in absent if k not in results]
        results.update(zip(missing, compute_all(missing)))
        if len(self) + len(results) > self.limit // 2:
            results.update((k, self[k]) for k in keys if k in self)
            self.older = dict(self)
            self.clear()
        self.update(results)

    def forget(self) -> None:
        """Free the memory, for whatever the Python worker runs next."""
        self.clear()
        self.older = {}
        return_freed_memory()
