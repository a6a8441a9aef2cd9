"""An FM-index over sequences of numbered words, searched for many phrases at once."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """A sequence of small numbers that answers rank and access, one bit plane per level."""

    def __init__(self, values: np.ndarray, largest: int) -> None:
        self.levels = range(max(int(largest).bit_length(), 1) - 1, -1, -1)
        self.ones, self.zeros = [], []
        for level in self.levels:
            bit = (values >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]))
            self.zeros.append(values.size - int(self.ones[-1][-1]))
            values = np.concatenate([values[bit == 0], values[bit == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position ``end``."""
        start = np.zeros_like(end)
        for level, ones, zeros in zip(self.levels, self.ones, self.zeros):
            bit = (symbol >> level) & 1 == 1
            start = np.where(bit, zeros + ones[start], start - ones[start])
            end = np.where(bit, zeros + ones[end], end - ones[end])
        return end - start

    def access(self, at: np.ndarray) -> np.ndarray:
        """The symbol at each position."""
        symbol = np.zeros_like(at)
        for ones, zeros in zip(self.ones, self.zeros):
            bit = ones[at + 1] - ones[at]
            at = np.where(bit == 1, zeros + ones[at], at - ones[at])
            symbol = 2 * symbol + bit
        return symbol


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    length = 1
    while True:
        after = np.full(rank.size, -1, dtype=np.int64)
        after[:-length] = rank[length:]
        keys = rank * (rank.size + 1) + after + 1
        order = np.argsort(keys, kind="stable")
        rank[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[0]]) != 0)
        length *= 2
        if rank[order[-1]] == rank.size - 1 or length >= rank.size:
            return order


class PhraseIndex:
    """Finds phrases in word sequences that are stored end to end.

    ``words`` holds word numbers from 1 to ``largest``, with a 0 before each sequence. Every
    ``sample``-th suffix position and the first of each sequence are stored, so an occurrence
    is located in at most ``sample`` steps back through the text.
    """

    def __init__(self, words: np.ndarray, largest: int, sample: int = 8) -> None:
        # sequences end in marks of their own, in text order, so that no suffix equals another
        marks = np.flatnonzero(words == 0)
        distinct = words.astype(np.int64) + marks.size
        distinct[marks] = np.arange(marks.size)
        order = suffix_order(distinct)
        self.before = WaveletMatrix(words[order - 1].astype(np.int64), largest)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=largest + 1))])
        kept = (order % sample == 0) | (words[order - 1] == 0)
        self.sampled, self.positions = np.concatenate([[0], np.cumsum(kept)]), order[kept]

    def _back(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self.starts[symbol] + self.before.rank(symbol, at)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase number, position) of every occurrence; ``phrases`` has a phrase of word
        numbers in each row, all of one length. Word number -1 occurs nowhere."""
        number = np.flatnonzero((phrases > 0).all(axis=1))
        low = np.zeros(number.size, dtype=np.int64)
        high = np.full(number.size, self.starts[-1], dtype=np.int64)
        for column in phrases.T[::-1]:
            low, high = self._back(column[number], low), self._back(column[number], high)
            some = low < high
            number, low, high = number[some], low[some], high[some]
        count = high - low
        number = np.repeat(number, count)
        row = np.arange(number.size) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        position, todo, steps = np.empty(number.size, dtype=np.int64), np.arange(number.size), 0
        while todo.size:
            known = self.sampled[row + 1] > self.sampled[row]
            position[todo[known]] = self.positions[self.sampled[row[known]]] + steps
            todo, row, steps = todo[~known], row[~known], steps + 1
            row = self._back(self.before.access(row), row)
        return number, position
