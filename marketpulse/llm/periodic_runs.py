"""Passages that repeat one after another, such as a menu pasted many times.

The words of some texts at a time are numbered and joined to one row, each text closed by a number of its own.  A run
of period q and length 4q or more holds some multiple of 3q and the word q after it, so for each q only
these places are candidates.  How far the two agree, forwards and backwards, tells a run's exact bounds;
a grammar of the row, and one of the reversed row, answer that without suffix arrays.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.common import text_slices
from marketpulse.llm.recompression import Grammar

#: A run has at least this many words, and its period as often as ``TIMES``.
LEAST_WORDS, TIMES = 6, 4


def _numbered(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The joined row of word numbers, and where each text begins in it, the end of the last one included."""
    begins = np.cumsum([0, *(len(words) + 1 for words in texts)])
    numbers: defaultdict[bytes | int, int] = defaultdict(count().__next__)
    closed = chain.from_iterable(chain(words, (n,)) for n, words in enumerate(texts))
    return np.fromiter(map(numbers.__getitem__, closed), np.int64, begins[-1]), begins


class _Search:
    """The runs found so far in ``row``, and which of them each word is in."""

    def __init__(self, row: np.ndarray):
        self.size = len(row)
        self.ahead = Grammar(row)
        # the last symbol of a grammar's text must be its only one, which the reversed row's isn't
        self.back = Grammar(np.append(row[::-1], row.max() + 1))
        self.found = np.zeros((0, 3), np.int64)
        self.within = np.full(len(row), -1, np.int32)

    def new(self, at: np.ndarray, q: int) -> np.ndarray:
        """The places of ``at`` that aren't sure to give a known run again.

        A run of period p gives itself for each multiple of p as well.
        """
        if not len(self.found):
            return at
        own = self.within[at]
        return at[(own < 0) | (own != self.within[at + q]) | (q % self.found[own, 2] != 0)]

    def extend(self, at: np.ndarray, q: np.ndarray) -> None:
        """Adds the runs of periods ``q`` that hold the words ``at`` and ``at + q``."""
        back = self.back.common(self.size - at, self.size - at - q)
        start, length = at - back, self.ahead.common(at, at + q) + back + q
        kept = length >= np.maximum(LEAST_WORDS, TIMES * q)
        runs = np.unique(np.column_stack([start, length, q])[kept], axis=0)
        for number, (begin, n, _) in enumerate(runs.tolist(), len(self.found)):
            self.within[begin:begin + n] = number
        self.found = np.concatenate([self.found, runs])


def find_runs(texts: list[list[bytes]], block: int = 200_000) -> list[list[tuple[int, int, int]]]:
    """``start, length, period`` of every run of each text, by start, then period.

    A run is as long as it can be, and its period the smallest that it has.  About ``block`` candidates are held at a time.
    """
    if not any(len(words) >= LEAST_WORDS for words in texts):
        return [[] for _ in texts]
    row, begins = _numbered(texts)
    search, places, periods, waiting = _Search(row), [], [], 0
    longest = max(map(len, texts)) // TIMES
    for q in range(1, longest + 1):
        step = (TIMES - 1) * q
        at = search.new(np.flatnonzero(row[:-q:step] == row[q::step]) * step, q)
        if len(at):
            places.append(at)
            periods.append(np.full(len(at), q))
            waiting += len(at)
        if places and (waiting >= block or q == longest):
            search.extend(np.concatenate(places), np.concatenate(periods))
            places, periods, waiting = [], [], 0
    # multiples of a run's period give the same bounds; the smallest comes first
    found = np.unique(search.found, axis=0)
    found = found[np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))[:len(found)]]
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    cuts = np.searchsorted(found[:, 0], begins)
    return [[(a - begin, n, p) for a, n, p in found[i:j].tolist()] for begin, i, j in zip(begins.tolist(), cuts, cuts[1:], strict=False)]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats, so that of each run its first period stays."""
    if not runs:
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [w for w, inside in zip(words, np.cumsum(edges).tolist(), strict=False) if not inside]


def with_runs(docs: DataFrame, column: str = "repeats", slice_chars: int = 1_000_000) -> DataFrame:
    """``docs`` with ``column``: ``runs`` (``start, length, period`` in words, by start, then period) and ``collapsed``.

    Words are split at ASCII white space.  ``collapsed`` is the text without the words that a run repeats, the others
    joined by single spaces.  A null text counts as empty.  Texts are worked on in slices of ``slice_chars``,
    which bounds the memory of a task but for a single longer text; the results don't depend on it.
    """
    @F.pandas_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            for part in text_slices(texts, slice_chars):
                split = [t.encode("utf-8", "surrogatepass").split() for t in part]
                rows = [(runs, b" ".join(collapsed(words, runs)).decode("utf-8", "surrogatepass"))
                        for words, runs in zip(split, find_runs(split), strict=True)]
                yield pd.DataFrame(rows, columns=["runs", "collapsed"])

    return docs.withColumn(column, found(F.col("text")))
