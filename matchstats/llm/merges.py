"""Byte-pair merging of many words at once with numpy.

All words lie in one flat array of symbols. In each round every word finds its best
pair and merges it, all words at the same time; words without a pair leave the array.
The result is that of merging each word on its own, best pair first and leftmost
among equals.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

NONE = np.iinfo(np.int32).max


class PairTable:
    """Which neighbouring symbols merge, into what, and in which order (low ``order`` first)."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray, order: np.ndarray):
        keys = self._keys(left, right)
        at = np.argsort(keys, kind="stable")
        self.keys, self.merged, self.order = keys[at], merged[at].astype(np.int32), order[at].astype(np.int32)
        # A pair may be merged at all its places in one round only if nothing that a merge creates comes before it.
        sides, orders = np.concatenate((left[at], right[at])), np.tile(self.order, 2)
        by_side = np.lexsort((orders, sides))
        symbols, first = np.unique(sides[by_side], return_index=True)
        found = np.minimum(np.searchsorted(symbols, self.merged), len(symbols) - 1)
        follows = np.where(symbols[found] == self.merged, orders[by_side][first][found], NONE)
        self.at_once = follows > self.order

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) << 32) | right.astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The number of each pair in this table, or -1."""
        keys = self._keys(left, right)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1).astype(np.int32)


def _pairs_at(places: np.ndarray, symbols: np.ndarray, word: np.ndarray, table: PairTable) -> np.ndarray:
    """The pair that starts at each place, or -1 at the end of a word."""
    after = np.minimum(places + 1, len(symbols) - 1)
    inside = (after > places) & (word[after] == word[places])
    return np.where(inside, table.find(symbols[places], symbols[after]), -1)


def merge_words(symbols: np.ndarray, lengths: np.ndarray, table: PairTable) -> tuple[np.ndarray, np.ndarray]:
    """Merge every word as far as it goes; returns the remaining symbols and their number per word."""
    word = np.repeat(np.arange(len(lengths)), lengths)
    symbols = symbols.astype(np.int32)
    pair = _pairs_at(np.arange(len(symbols)), symbols, word, table) if len(symbols) else symbols
    ended: list[tuple[np.ndarray, np.ndarray]] = []
    while len(symbols):
        order = np.where(pair >= 0, table.order[pair], NONE)
        starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        best = np.minimum.reduceat(order, starts)
        best = np.repeat(best, np.diff(np.append(starts, len(symbols))))
        busy = best < NONE
        if not busy.all():
            ended.append((word[~busy], symbols[~busy]))
            symbols, word, pair, order, best = symbols[busy], word[busy], pair[busy], order[busy], best[busy]
            if not len(symbols):
                break
        at = np.flatnonzero(order == best)
        count = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, count, 0))
        at = at[(count - run) % 2 == 0]  # of overlapping places the leftmost, then every other one
        leftmost = np.concatenate(([True], word[at][1:] != word[at][:-1]))
        at = at[leftmost | table.at_once[pair[at]]]
        symbols[at] = table.merged[pair[at]]
        left = np.ones(len(symbols), dtype=bool)
        left[at + 1] = False
        symbols, word, pair = symbols[left], word[left], pair[left]
        at = at - np.arange(len(at))
        changed = np.unique(np.concatenate((at, at[at > 0] - 1)))
        pair[changed] = _pairs_at(changed, symbols, word, table)
    if not ended:
        return symbols, np.zeros(len(lengths), np.int64)
    word = np.concatenate([w for w, _ in ended])
    symbols = np.concatenate([s for _, s in ended])
    return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(lengths))


class WordStore:
    """The merged symbols of the words seen so far, kept while they are at most ``limit`` words."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 300_000):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.number: dict[str, int] = {}
        self.symbols, self.starts, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def numbers(self, words: list[str]) -> np.ndarray:
        """The number of each word in this store; valid until the next call."""
        if len(self.number) > self.limit:
            self._clear()
        new = list({w for w in words if w not in self.number})
        if new:
            symbols, lengths = self.encode(new)
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            self.starts = np.concatenate((self.starts, len(self.symbols) + np.cumsum(lengths) - lengths))
            self.lengths = np.concatenate((self.lengths, lengths))
            self.symbols = np.concatenate((self.symbols, symbols))
        return np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))

    def spell(self, numbers: np.ndarray) -> np.ndarray:
        """The symbols of the words with these numbers, one after another."""
        lengths = self.lengths[numbers]
        before = np.cumsum(lengths) - lengths
        return self.symbols[np.repeat(self.starts[numbers] - before, lengths) + np.arange(int(lengths.sum()))]
