"""An FM-index over integer symbols: backward search through wavelet-matrix ranks, many phrases at once."""

from __future__ import annotations

import numpy as np

#: Every so many text positions are stored; others are found by walking to one.
SAMPLED = 8


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` in order, by doubling the compared length."""
    n = len(text)
    order = np.argsort(text, kind="stable")
    width = 1
    rank = np.empty(n, np.int64)
    keys = text[order]
    while True:
        rank[order] = np.cumsum(np.r_[0, keys[1:] != keys[:-1]])
        if rank[order[-1]] == n - 1:
            return order
        pair = rank * (n + 1)
        pair[:n - width] += rank[width:] + 1
        order = np.argsort(pair, kind="stable")
        keys = pair[order]
        width *= 2


class PhraseIndex:
    """Finds phrases in ``text``, whose symbols are 1 or more, or 0 between runs."""

    def __init__(self, text: np.ndarray, symbols: int):
        symbols += 1
        text = np.append(np.where(text == 0, symbols, text), 0).astype(np.int64)  # 0 is left to the end alone
        order = suffix_array(text)
        last = text[order - 1]  # the symbol before each suffix
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols + 1))])
        self.levels = []
        for bit in range(int(symbols).bit_length() - 1, -1, -1):
            ones = (last >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)
            self.levels.append((bit, before, len(last) - int(before[-1])))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        self.blocks = self._down(np.arange(symbols + 1), np.zeros(symbols + 1, np.int64))
        self.symbols_before = text[order - 1]
        self.sampled = np.where(order % SAMPLED == 0, order, -1)

    def _down(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for bit, before, zeros in self.levels:
            ones = before[place]
            place = np.where((symbol >> bit) & 1, zeros + ones, place - ones)
        return place

    def _step(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The number of suffixes that start with ``symbol`` and then rank below ``place``, added to those of smaller symbols."""
        return self.starts[symbol] + self._down(symbol, place) - self.blocks[symbol]

    def occurrences(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(phrase number, start)`` of every occurrence; rows of ``phrases`` are aligned to the right."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.starts[-1])
        for back in range(1, phrases.shape[1] + 1):
            open_ = np.flatnonzero((lengths >= back) & (low < high))
            symbol = phrases[open_, -back]
            low[open_], high[open_] = self._step(symbol, low[open_]), self._step(symbol, high[open_])
        counts = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(phrases)), counts)
        row = np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        start, walked = np.full(len(row), -1), np.zeros(len(row), np.int64)
        todo = np.arange(len(row))
        while len(todo):
            known = self.sampled[row[todo]]
            found = known >= 0
            start[todo[found]] = known[found] + walked[todo[found]]
            todo = todo[~found]
            row[todo] = self._step(self.symbols_before[row[todo]], row[todo])
            walked[todo] += 1
        return phrase, start
