"""A compressed full-text index over sequences of words, searched backwards through a wavelet matrix."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts how often a symbol occurs before a position, one bit of the symbol at a time."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels: list[tuple[int, np.ndarray, np.ndarray, int]] = []
        for level in range(max(1, int(largest).bit_length()) - 1, -1, -1):
            bits = (symbols >> level & 1).astype(bool)
            packed = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]]).astype(np.int32)
            self.levels.append((level, packed, before, int(len(bits) - bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How far each position lies within the block of its symbol, after sorting by the symbols' bits."""
        for level, packed, before, zeros in self.levels:
            word = ends >> 6
            below = packed[word] & ((np.uint64(1) << (ends & 63).astype(np.uint64)) - np.uint64(1))
            ones = before[word] + np.bitwise_count(below)
            ends = np.where(symbols >> level & 1, zeros + ones, ends - ones)
        return ends


class FmIndex:
    """Answers how often a run of words occurs in a text, extending the run to the left word by word.

    Suffixes are sorted by their first ``depth`` words or more, which is enough for runs up to that length.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.size, self.largest = len(text), int(text.max(initial=0))
        rank, step = text.astype(np.int64), 1
        while step < depth:
            after = np.zeros(len(rank), np.int64)
            after[:-step] = rank[step:] + 1
            distinct, rank = np.unique(rank * (int(rank.max(initial=0)) + 2) + after, return_inverse=True)
            step *= 2
            if len(distinct) == len(text):
                break
        order = np.argsort(rank, kind="stable")
        self.tree = WaveletMatrix(text[order - 1], self.largest)
        self.first = self.tree.rank(np.arange(self.largest + 1), np.zeros(self.largest + 1, np.int64))
        self.below = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=self.largest + 1))])

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of suffixes that start with each symbol and go on as those from low to high."""
        both = self.tree.rank(np.concatenate([symbols, symbols]), np.concatenate([low, high]))
        shift = self.below[symbols] - self.first[symbols]
        return both[: len(low)] + shift, both[len(low) :] + shift


def repeated_runs(pieces: list[np.ndarray], least: int, depth: int, copied: np.ndarray | None = None) -> list[list[tuple[int, int]]]:
    """For each piece the runs (start, end) of at least ``least`` words that occur again anywhere in the pieces.

    Pieces marked in ``copied`` stand for several equal ones: the index holds them twice, but they are searched once.

    Matching statistics from the right: the longest repeated run that ends at a
    word is found by extending it to the left until it occurs only once. All
    pieces are searched side by side. Runs longer than ``depth`` are reported in parts.
    """
    if copied is not None:
        pieces = pieces + [p for p, more in zip(pieces, copied) if more]
    asked = len(pieces) - (0 if copied is None else int(copied.sum()))
    sizes = np.array([len(p) for p in pieces])
    starts = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    text = np.zeros(int((sizes + 1).sum()), np.int64)
    inside = np.ones(len(text), bool)
    inside[starts + sizes] = False
    text[inside] = np.unique(np.concatenate(pieces), return_inverse=True)[1] + 1
    index = FmIndex(text, depth)
    found: list[list[tuple[int, int]]] = [[] for _ in range(asked)]
    lane = np.flatnonzero(sizes[:asked] >= least)
    end = sizes[lane] - 1
    at, low, high = end.copy(), np.zeros(len(lane), np.int64), np.full(len(lane), len(text))
    while len(lane):
        symbol = np.where(at >= 0, text[starts[lane] + np.maximum(at, 0)], 0)
        new_low, new_high = index.extend(symbol, low, high)
        more = (at >= 0) & (new_high - new_low >= 2) & (end - at < depth)
        stopped = np.flatnonzero(~more)
        low, high, at = np.where(more, new_low, 0), np.where(more, new_high, len(text)), at - 1
        if len(stopped):
            first = at[stopped] + 2
            long = end[stopped] - first + 1 >= least
            for k in np.flatnonzero(long):
                found[lane[stopped[k]]].append((int(first[k]), int(end[stopped[k]]) + 1))
            end[stopped] = np.where(long, first + least - 2, end[stopped] - 1)
            at[stopped] = end[stopped]
            going = end >= least - 1
            lane, end, at, low, high = lane[going], end[going], at[going], low[going], high[going]
    return found
