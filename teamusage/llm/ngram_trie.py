"""A compact trie of word n-grams with their counts.

Symbols are 64-bit. An n-gram is its context, the hash of all symbols but the
last, and the last symbol. A context's successors lie side by side, so the trie
stores only where each context's successors begin: a sequence that never falls,
kept in Elias-Fano form. To find a successor is to search the last symbols
between two such pointers. One trie holds one hash range of all n-grams, so a
common context, which has many successors, is spread over all tries.
"""

from __future__ import annotations

import numpy as np

LOW_BITS = 8
WORD_BITS = 8
# PLACE[byte, n]: where the n-th one of a byte stands, from its first bit.
PLACE = np.argsort(1 - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1), axis=1, kind="stable").astype(np.uint8)


def elias_fano(values: np.ndarray) -> dict[str, np.ndarray]:
    """A sequence that never falls: low bits as they are, high bits in unary."""
    ones = (values >> LOW_BITS) + np.arange(len(values))
    bits = np.zeros(-(-(int(ones[-1]) + 1) // WORD_BITS) * WORD_BITS, np.uint8)
    bits[ones] = 1
    before = np.cumsum(bits.reshape(-1, WORD_BITS).sum(axis=1, dtype=np.int64))
    return {"low": (values & ((1 << LOW_BITS) - 1)).astype(np.uint8), "high": np.packbits(bits),
            "before": np.concatenate([[0], before[:-1]]).astype(np.uint32)}


def value_at(packed: dict[str, np.ndarray], index: np.ndarray) -> np.ndarray:
    """The values at ``index``: the position of the index-th one gives the high bits."""
    word = np.searchsorted(packed["before"], index, side="right") - 1
    place = PLACE[packed["high"][word], index - packed["before"][word]]
    return ((word * WORD_BITS + place - index) << LOW_BITS) + packed["low"][index]


class Trie:
    """The n-grams of one hash range; counts of an n-gram given several times are added."""

    def __init__(self, contexts: np.ndarray, lasts: np.ndarray, counts: np.ndarray):
        order = np.lexsort((lasts, contexts))
        contexts, lasts = contexts[order], lasts[order]
        opens = np.ones(len(order), bool)  # whether a context begins here
        opens[1:] = contexts[1:] != contexts[:-1]
        new = opens.copy()
        new[1:] |= lasts[1:] != lasts[:-1]
        starts = np.flatnonzero(new)
        self.contexts, self.last = contexts[opens], lasts[starts]
        self.counts = np.add.reduceat(counts[order].astype(np.int64), starts) if len(starts) else np.zeros(0, np.int64)
        self.begins = elias_fano(np.append(np.flatnonzero(opens[starts]), len(starts)))

    def count(self, contexts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
        """How often each n-gram was counted; 0 for those that the trie lacks."""
        found = np.zeros(len(contexts), np.int64)
        node = np.searchsorted(self.contexts, contexts)
        rows = np.flatnonzero(node < len(self.contexts))
        rows = rows[self.contexts[node[rows]] == contexts[rows]]
        low, end = value_at(self.begins, node[rows]), value_at(self.begins, node[rows] + 1)
        high, wanted = end.copy(), lasts[rows]
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) >> 1
            less = self.last[middle] < wanted[open_]
            low[open_[less]], high[open_[~less]] = middle[less] + 1, middle[~less]
            open_ = open_[low[open_] < high[open_]]
        hit = np.flatnonzero(low < end)
        hit = hit[self.last[low[hit]] == wanted[hit]]
        found[rows[hit]] = self.counts[low[hit]]
        return found
