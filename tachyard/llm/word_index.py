"""An FM-index over word sequences: suffix array, Burrows-Wheeler transform, wavelet matrix."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes sorted by their first ``depth`` symbols at least, by prefix doubling."""
    rank, step = text.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while True:
        after = np.zeros(len(rank), np.int64)
        after[:-step] = rank[step:] + 1
        pair = rank * (int(rank.max()) + 2) + after
        order = np.argsort(pair, kind="stable")
        ordered = pair[order]
        new = np.empty(len(rank), np.int64)
        new[order] = np.cumsum(np.concatenate(([0], ordered[1:] != ordered[:-1])))
        rank, step = new, step * 2
        if step >= min(depth, len(text)) or rank.max() == len(rank) - 1:
            return order


class WordIndex:
    """Backward search for the windows of the indexed text, one step a word.

    ``words`` are symbols from 1; 0 separates sequences.  Windows hold ``width`` words.
    """

    def __init__(self, words: np.ndarray, width: int):
        self.words, self.width = words, width
        self.order = suffix_array(words, width + 1)
        last = words[self.order - 1]  # of the suffix at 0, the final separator
        counts = np.bincount(words)
        self.first = np.concatenate(([0], np.cumsum(counts)))
        self.levels = []
        for bit in reversed(range(max(1, int(words.max()).bit_length()))):
            ones = (last >> bit) & 1
            before = np.concatenate(([0], np.cumsum(ones, dtype=np.int32)))
            zeros = len(last) - int(before[-1])
            self.levels.append((bit, before, zeros))
            last = np.concatenate((last[ones == 0], last[ones == 1]))
        self.starts = self._intervals()

    def _intervals(self) -> np.ndarray:
        """For every suffix, the first rank of those that share its first ``width`` words."""
        alike = np.arange(1, len(self.order))
        text = np.concatenate((self.words, np.zeros(self.width, self.words.dtype)))
        for k in range(self.width):
            alike = alike[text[self.order[alike] + k] == text[self.order[alike - 1] + k]]
        starts = np.arange(len(self.order))
        starts[alike] = 0
        return np.maximum.accumulate(starts)

    def _occurrences(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before place ``at`` of the transform."""
        start = np.zeros(len(symbol), np.int64)
        for bit, before, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            start_ones, at_ones = before[start], before[at]
            start = np.where(one, zeros + start_ones, start - start_ones)
            at = np.where(one, zeros + at_ones, at - at_ones)
        return at - start

    def _extend(self, symbol: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The first suffix that begins with ``symbol`` and what the suffixes at ``low`` begin with."""
        return self.first[symbol] + self._occurrences(symbol, low)

    def match(self, last: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of windows in the text, and the first rank of each one's suffix interval.

        ``count`` windows end the run of windows at each place of ``last``.  The last one is
        searched word by word.  Each window before it takes one word more in front, and then
        gives up the word at its end by widening to all suffixes that share the rest.
        """
        low = np.zeros(len(last), np.int64)
        for k in reversed(range(self.width)):
            low = self._extend(self.words[last + k], low)
        places, ranks, back = [last], [low], 0
        while len(last):
            back += 1
            more = count > back
            last, count, low = last[more], count[more], low[more]
            low = self.starts[self._extend(self.words[last - back], low)]
            places.append(last - back)
            ranks.append(low)
        return np.concatenate(places), np.concatenate(ranks)
