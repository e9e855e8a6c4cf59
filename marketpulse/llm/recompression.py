"""A text as a run-length grammar made by recompression, and how far two of its positions agree.

Two kinds of levels alternate.  One replaces each run of an equal symbol by one symbol.  The next deals all symbols into
a left and a right half and replaces each pair of a left and a right symbol by one symbol.  Where a symbol of the
next level begins depends on the neighbours alone, so equal stretches are replaced alike, but for their edges.

Two positions are therefore compared with at most one step on each level: upwards while the symbols are equal, then
downwards to the first difference.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd


@dataclass(frozen=True)
class _Level:
    """``symbols`` of a level; ``first[k]`` is where the k-th symbol of the next level begins here, ``above`` its inverse."""

    symbols: np.ndarray
    runs: bool
    first: np.ndarray
    above: np.ndarray


def _half(symbols: np.ndarray, level: int) -> np.ndarray:
    """Whether each symbol is a left one on this level; a fixed mix of its number decides."""
    x = (symbols.astype(np.uint64) + np.uint64(level << 40)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x >> np.uint64(63)).astype(bool)


class Grammar:
    """The levels of ``text``, an array of numbers from 0 whose last one occurs nowhere else."""

    def __init__(self, text: np.ndarray):
        symbols, fresh = text.astype(np.int32), int(text.max(initial=0)) + 1
        self.levels: list[_Level] = []
        while len(symbols) > 1:
            runs = len(self.levels) % 2 == 0
            joined = np.zeros(len(symbols), bool)  # belongs to the same symbol of the next level as the one before
            if runs:
                joined[1:] = symbols[1:] == symbols[:-1]
            else:
                left = _half(symbols, len(self.levels))
                joined[1:] = left[:-1] & ~left[1:]
            first = np.flatnonzero(~joined).astype(np.int32)
            self.levels.append(_Level(symbols, runs, np.append(first, np.int32(len(symbols))), np.cumsum(~joined, dtype=np.int32) - 1))
            length = np.diff(self.levels[-1].first)
            made = np.flatnonzero(length > 1)
            following = symbols[first]
            if len(made):
                other = length[made] if runs else symbols[first[made] + 1]
                numbers, known = pd.factorize(following[made].astype(np.int64) * (int(other.max()) + 1) + other)
                following[made] = fresh + numbers
                fresh += len(known)
            symbols = following
        self.top = symbols

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols are equal from positions ``a`` and ``b`` on, for each two different positions."""
        p, q = a.astype(np.int64), b.astype(np.int64)
        stopped: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        open_ = np.arange(len(p))
        for level in self.levels:
            equal = level.symbols[p] == level.symbols[q]
            vp, vq = level.above[p], level.above[q]
            # a symbol in the middle of one above is passed, and what follows it begins one above
            inside = (level.first[vp] != p) | (level.first[vq] != q)
            if level.runs:
                rest_p, rest_q = level.first[vp + 1] - p, level.first[vq + 1] - q
                step = np.where(inside & equal, np.minimum(rest_p, rest_q), 0)
                equal &= ~inside | (rest_p == rest_q)
            else:
                step = (inside & equal).astype(np.int64)
            p, q = p + step, q + step
            stopped.append((open_[~equal], p[~equal], q[~equal]))
            open_, p, q = open_[equal], level.above[p[equal]], level.above[q[equal]]
            if not len(open_):
                break
        return self._descended(stopped, len(a)) - a

    def _descended(self, stopped: list[tuple[np.ndarray, np.ndarray, np.ndarray]], size: int) -> np.ndarray:
        """The positions in the text of the first difference, from the symbols that differ on the level where each stopped."""
        which = p = q = np.zeros(0, np.int64)
        for level, (more, more_p, more_q) in zip(reversed(self.levels[:len(stopped)]), reversed(stopped), strict=True):
            p, q = level.first[p], level.first[q]
            # symbols above differ, so these do, or those after the equal part
            equal = level.symbols[p] == level.symbols[q]
            if level.runs:
                step = np.where(equal, np.minimum(level.first[level.above[p] + 1] - p, level.first[level.above[q] + 1] - q), 0)
            else:
                step = equal.astype(np.int64)
            which, p, q = (np.concatenate(x) for x in ((which, more), (p + step, more_p), (q + step, more_q)))
        found = np.zeros(size, np.int64)
        found[which] = p
        return found
