"""Encode whole texts with a tokenizer while running it once for each distinct segment of a task.

Tokenizers cut text at the start of each space-separated word before they look for tokens, so the
tokens of a text are those of its segments in a row, and most segments occur many times.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from ledgerline.llm import textarrays as ta

WHITE = ta.byte_set((0x20, 0x20), (0x09, 0x0D))
LETTER = ta.byte_set((0x41, 0x5A), (0x61, 0x7A))
#: Last bytes of non-ASCII white space in UTF-8, after which a run of white space does not begin.
TAILS = np.isin(np.arange(256), [*range(0x80, 0x8B), 0x85, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
STOP = np.isin(np.arange(256), [ord(c) for c in ".,!?;:"])
MOST_KEPT = 1 << 22  # ids kept for segments seen before; beyond it the store starts afresh


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each text, each run of spaces and each line break begins: no sentence piece extends across these."""
    space, line = data == 0x20, data == 0x0A
    starts = space | line
    starts[1:] &= ~(space[:-1] & space[1:])
    starts[1:] |= line[:-1]
    starts[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(starts)


def byte_pair_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where byte-pair encoders with the usual split pattern (words, numbers, signs, white space) surely cut.

    These are the begin of a run of white space, a stop after an ASCII letter, and an ASCII letter
    after a single line break that follows an ASCII sign or letter.
    """
    white, letter, solid = WHITE[data], LETTER[data], (data > 0x20) & (data < 0x7F)
    starts = white.copy()
    starts[1:] &= ~white[:-1] & ~TAILS[data[:-1]]
    starts[1:] |= STOP[data[1:]] & letter[:-1]
    starts[2:] |= letter[2:] & (data[1:-1] == 0x0A) & solid[:-2]
    starts[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(starts)


class SegmentEncoder:
    """Ids of texts cut by ``starts``; ``encode`` gets the distinct segments not seen before as strings."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], starts=byte_pair_starts):
        self.encode, self.starts = encode, starts
        self._clear()

    def _clear(self) -> None:
        self.known = np.zeros(0, np.uint64)  # sorted hashes
        self.row = np.zeros(0, np.int64)  # of each, its row in begins
        self.begins = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _learn(self, data: np.ndarray, hashes: np.ndarray, spans: np.ndarray) -> None:
        at = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != hashes[inside]
        raw = data.tobytes()
        found = self.encode([raw[a:b].decode("utf-8", "replace") for a, b in spans[new]])
        n = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for x in found for i in x), np.int32, int(n.sum()))
        self.known = np.insert(self.known, at[new], hashes[new])
        self.row = np.insert(self.row, at[new], len(self.begins) - 1 + np.arange(len(found)))
        self.begins = np.concatenate((self.begins, self.begins[-1] + np.cumsum(n)))
        self.ids = np.concatenate((self.ids, flat))

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin."""
        starts = self.starts(data, offsets)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        hashes = ta.hash_spans(ta.CODES[data], starts)
        distinct, first, each = np.unique(hashes, return_index=True, return_inverse=True)
        ends = np.append(starts[1:], len(data))
        spans = np.column_stack((starts, ends))[first]
        if len(self.ids) > MOST_KEPT:
            self._clear()
        self._learn(data, distinct, spans)
        at = np.searchsorted(self.known, distinct)
        row = self.row[at][each]
        n = self.begins[row + 1] - self.begins[row]
        total = np.concatenate(([0], np.cumsum(n)))
        ids = self.ids[np.repeat(self.begins[row] - total[:-1], n) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, offsets)]
