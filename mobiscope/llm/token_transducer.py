"""Byte-pair encoding as a finite-state transducer that is built while it runs.

A state is the longest end of the text read so far that begins a token, so
there are no more states than beginnings of tokens. Steps between states are
worked out when first taken. A state knows which tokens can end at its place.
Exactly one of them is the last token of the text up to there: the one that
stands together with the last token of the text before it.

No token that is still open reaches further back than the state, and what the
open ones have in common before them is final. So tokens are emitted after a
lookahead of bounded length, and the memory doesn't grow with the text.

A cut into tokens is the one that merging gives exactly if every two
neighbouring tokens come out unchanged when their joined bytes are merged, so
a token needs a check against the one before it alone.

Most pieces are short words. Many of them take each step together, as arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from mobiscope.llm.byte_pairs import Remembered, merge

LOOKAHEAD = 4096
MAX_NEIGHBOURS = 100_000
NONE = -1
# Pieces of up to so many bytes are encoded together, at most so many at once.
SHORT_BYTES = 64
TOGETHER = 16_384
# Remembered checks of neighbours for pieces encoded together: a power of two.
CHECK_BITS = 20


class TokenTransducer:
    """Encodes pieces by the ranks of a vocabulary, which must hold all single bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.beginnings = {t[:i] for t in ranks for i in range(1, len(t) + 1)}
        self.stand_together = Remembered(self._stand_together, MAX_NEIGHBOURS)
        self.halves: dict[int, tuple[int, int]] = {}
        self.states, self.numbers = [b""], {b"": 0}
        self.endings: list[list[tuple[int, int]]] = [[]]
        self.steps: dict[int, int] = {}
        # By token: its length, and the longest token that is an end of it.
        self.lengths = np.zeros(max(self.tokens) + 1, np.int64)
        self.shorter = np.full(len(self.lengths), NONE)
        for text, token in ranks.items():
            self.lengths[token] = len(text)
            self.shorter[token] = next((ranks[text[i:]] for i in range(1, len(text)) if text[i:] in ranks), NONE)
        self.checks = np.full(1 << CHECK_BITS, -1)

    def encode_all(self, pieces: list[bytes]) -> Iterator[bytes]:
        """The token ids of each piece, packed as little-endian unsigned 32-bit integers."""
        packed: dict[bytes, bytes] = {}
        short = sorted({p for p in pieces if 0 < len(p) <= SHORT_BYTES}, key=len, reverse=True)
        for start in range(0, len(short), TOGETHER):
            some = short[start : start + TOGETHER]
            packed.update(zip(some, self._encode_together(some)))
        for piece in pieces:
            yield packed[piece] if piece in packed else np.array(self.encode(piece), "<u4").tobytes()

    def _encode_together(self, pieces: list[bytes]) -> Iterator[bytes]:
        """The packed token ids of short pieces, which come longest first."""
        sizes, width = np.array([len(p) for p in pieces]), len(pieces[0])
        data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        # The last token up to each place of each piece.
        last = np.full((len(pieces), width + 1), NONE, np.int64)
        state = np.zeros(len(pieces), np.int64)
        for place in range(1, width + 1):
            rows = np.arange(np.searchsorted(-sizes, -place, side="right"))
            keys, which = np.unique(state[rows] << 8 | data[rows, place - 1], return_inverse=True)
            states = [self.steps[k] if k in self.steps else self._step(k) for k in keys.tolist()]
            state = np.array(states)[which]
            token = np.array([self.endings[s][0][1] for s in states])[which]
            while len(rows):
                fits = self._fit(last[rows, place - self.lengths[token]], token)
                last[rows[fits], place] = token[fits]
                rows, token = rows[~fits], self.shorter[token[~fits]]
        used, rows, place = np.zeros(last.shape, bool), np.arange(len(pieces)), sizes
        while len(rows):
            used[rows, place] = True
            place = place - self.lengths[last[rows, place]]
            rows, place = rows[place > 0], place[place > 0]
        ids, stops = last[used].astype("<u4").tobytes(), np.cumsum(4 * used.sum(axis=1)).tolist()
        return (ids[a:b] for a, b in zip([0, *stops], stops))

    def _fit(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Whether each token stands together with the one before it; every token can be the first."""
        pairs = before + 1 << 32 | token
        places = self._check_places(pairs)
        known = self.checks[places]
        new = known >> 1 != pairs
        if new.any():
            missing, which = np.unique(pairs[new], return_inverse=True)
            found = [p >> 32 == 0 or self._stand_together(((p >> 32) - 1, p & 0xFFFFFFFF)) for p in missing.tolist()]
            checked = missing << 1 | np.array(found)
            self.checks[self._check_places(missing)] = checked
            known[new] = checked[which]
        return (known & 1).astype(bool)

    @staticmethod
    def _check_places(pairs: np.ndarray) -> np.ndarray:
        return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - CHECK_BITS)

    def encode(self, piece: bytes) -> list[int]:
        """The token ids of one piece."""
        steps, endings, stand_together = self.steps, self.endings, self.stand_together
        out, state = [], 0
        # For each place in the text that is not final: the last token up to there and where it starts.
        last, starts = [NONE], [0]
        for byte in piece:
            key = state << 8 | byte
            state = steps[key] if key in steps else self._step(key)
            place = len(last)
            for length, token in endings[state]:
                before = last[place - length] if length <= place else None
                if before == NONE or before is not None and stand_together[before, token]:
                    last.append(token)
                    starts.append(place - length)
                    break
            if place % LOOKAHEAD == 0:
                final = self._final(starts, len(self.states[state]))
                out += self._cut(last, starts, final)
                last, starts = last[final:], [max(s - final, 0) for s in starts[final:]]
        return out + self._cut(last, starts, len(last) - 1)

    def _step(self, key: int) -> int:
        """The state after one more byte."""
        text = self.states[key >> 8] + bytes((key & 255,))
        while text not in self.beginnings:
            text = text[1:]
        number = self.numbers.get(text)
        if number is None:
            number = self.numbers[text] = len(self.states)
            self.states.append(text)
            ends = (text[i:] for i in range(len(text)))
            self.endings.append([(len(t), self.ranks[t]) for t in ends if t in self.ranks])
        self.steps[key] = number
        return number

    @staticmethod
    def _final(starts: list[int], depth: int) -> int:
        """The last place that the tokens up to each open place have in common."""
        still_open = set(range(max(len(starts) - 1 - depth, 0), len(starts)))
        while len(still_open) > 1:
            place = max(still_open)
            still_open.remove(place)
            still_open.add(starts[place])
        return still_open.pop()

    @staticmethod
    def _cut(last: list[int], starts: list[int], stop: int) -> list[int]:
        """The tokens up to a place."""
        ids = []
        while stop:
            ids.append(last[stop])
            stop = starts[stop]
        return ids[::-1]

    def _stand_together(self, pair: tuple[int, int]) -> bool:
        """Whether merging the bytes of two tokens gives these two again.

        A part at the touching ends of the tokens lasts until the merge that
        makes its parent. Two parts that face each other would merge across the
        boundary if their own merge ranks before both of those.
        """
        touching = list(self._edge_parts(pair[1], 0))
        for a, left_made, left_end in self._edge_parts(pair[0], 1):
            for b, right_made, right_end in touching:
                if left_made < right_end and right_made < left_end:
                    rank = self.ranks.get(a + b)
                    if rank is not None and rank < left_end and rank <= right_end:
                        return False
        return True

    def _edge_parts(self, token: int, side: int) -> Iterator[tuple[bytes, float, float]]:
        """The parts that the first (0) or last (1) byte of a token belongs to: (part, rank made, rank merged away)."""
        end = float("inf")
        while len(part := self.tokens[token]) > 1:
            yield part, token, end
            end, token = token, self._halves(token)[side]
        yield part, -1, end

    def _halves(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge makes a token."""
        found = self.halves.get(token)
        if found is None:
            parts = merge(self.tokens[token], lambda a, b: r if (r := self.ranks.get(a + b)) is not None and r < token else None)
            found = self.halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]])
        return found
