"""Packing documents into fixed-length training sequences.

Only the histogram of piece lengths matters for how full the sequences get, so
the packing is planned on it, whatever the number of documents.  The plan solves
the configuration linear program (a configuration is a multiset of lengths that
fits one sequence) for the whole histogram by column generation: the simplex
method uses the configurations known so far, and a knapsack dynamic program finds
new ones at the prices of its solution.  The solution is rounded down, and a
best-fit pass packs what is left.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.llm.common import stored
from marketpulse.llm.encoders import Vocabulary

Configuration = tuple[int, ...]


class Knapsack:
    """The multisets of lengths with most weight for every room up to ``size``; ``weights[n]`` is the weight of length n.

    Lengths of no weight are left out.
    """

    def __init__(self, weights: np.ndarray, size: int) -> None:
        gain = np.where(weights > 0, weights, -np.inf)
        self.least = int(np.argmax(weights > 0)) if (weights > 0).any() else size + 1
        self.chosen = [0] * (size + 1)
        best = np.zeros(size + 1)  # by size - room, so that each step reads a contiguous slice
        for room in range(self.least, size + 1):
            value = best[size - room + 1:] + gain[1:room + 1]
            k = int(value.argmax())
            best[size - room], self.chosen[room] = value[k], k + 1
        self.most = float(best[0])

    def fill(self, room: int) -> Configuration:
        out = []
        while room >= self.least:
            out.append(self.chosen[room])
            room -= out[-1]
        return tuple(out)


def sound_prices(lengths: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Prices at which no configuration costs more than 1; of a few such families the one that asks for most sequences.

    Lengths over ``size - k`` cost 1, lengths under k nothing, and others their share of a sequence.
    """
    def prices(k: int) -> np.ndarray:
        return np.where(lengths > size - k, 1.0, np.where(lengths < k, 0.0, lengths / size))

    return max((prices(k) for k in range(size // 2 + 1)), key=lambda p: float(p @ counts))


def fractional_packing(histogram: Counter, size: int, known: Iterable[Configuration] = (),
                       tolerance: float = 0.002) -> list[tuple[Configuration, float]]:
    """Configurations and their fractional uses that hold every length as often as it occurs, in fewest sequences.

    ``known`` configurations are tried first.  Ends when the number of sequences is proven to be
    within ``tolerance`` of the least, or within one sequence.
    """
    lengths = np.array(sorted(histogram), np.int64)
    counts = np.array([histogram[n] for n in lengths.tolist()], float)
    at = np.zeros(size + 1, np.int64)
    at[lengths] = np.arange(len(lengths))
    basis: list[Configuration] = [(n,) * (size // n) for n in lengths.tolist()]
    inverse = np.diag(1.0 / (size // lengths))
    uses, prices = inverse @ counts, inverse.sum(axis=0)
    sound = sound_prices(lengths, counts, size)
    least = float(sound @ counts)
    pool = sorted(set(known) | set(basis))

    def indexed() -> tuple[np.ndarray, np.ndarray]:
        ends = np.cumsum([len(c) for c in pool])
        return at[np.concatenate([np.array(c) for c in pool])], np.concatenate([[0], ends[:-1]])

    def priced() -> list[Configuration]:
        """For each length the best configuration with it, at prices drawn towards sound ones; those that save sequences."""
        nonlocal sound, least
        for share in (0.9, 0.6, 0.3, 0.0):
            mixed = share * sound + (1 - share) * np.maximum(prices, 0)
            weights = np.zeros(size + 1)
            weights[lengths] = mixed
            knapsack = Knapsack(weights, size)
            if mixed @ counts / knapsack.most > least:
                sound = mixed / knapsack.most
                least = float(sound @ counts)
            found = {tuple(sorted((n, *knapsack.fill(size - n)), reverse=True)) for n in lengths.tolist()}
            saving = [c for c in found if prices[at[list(c)]].sum() > 1 + 1e-7]
            if saving:
                return saving
        return []

    members, starts = indexed()
    while uses.sum() > max(least * (1 + tolerance), least + 1):
        values = np.add.reduceat(prices[members], starts)
        enters = int(values.argmax())
        if values[enters] <= 1 + 1e-7:
            new = priced()
            if not new:
                break
            pool += sorted(new)
            members, starts = indexed()
            continue
        rows, times = np.unique(at[list(pool[enters])], return_counts=True)
        change = inverse[:, rows] @ times
        ratio = np.full(len(uses), np.inf)
        np.divide(uses, change, out=ratio, where=change > 1e-9)
        leaves = int(ratio.argmin())
        amount = max(ratio[leaves], 0.0)
        row = inverse[leaves] / change[leaves]
        i, j = np.flatnonzero(np.abs(change) > 1e-13), np.flatnonzero(np.abs(row) > 1e-13)
        inverse[np.ix_(i, j)] -= np.outer(change[i], row[j])
        inverse[leaves] = row
        uses -= amount * change
        uses[leaves] = amount
        basis[leaves] = pool[enters]
        prices = prices + (1 - values[enters]) * row
    return list(zip(basis, uses.tolist(), strict=True))


def best_fit(counts: Counter, size: int) -> Counter:
    """Best-fit decreasing over lengths with their counts; equal partly filled sequences are handled together."""
    groups: dict[int, Counter] = {}
    gaps: list[int] = []

    def put(gap: int, content: Configuration, n: int) -> None:
        if gap not in groups:
            groups[gap] = Counter()
            insort(gaps, gap)
        groups[gap][content] += n

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            k = bisect_left(gaps, length)
            if k < len(gaps):
                gap = gaps[k]
                content, n = groups[gap].popitem()
                if not groups[gap]:
                    del groups[gap], gaps[k]
                take = min(left, n)
                if n > take:
                    put(gap, content, n - take)
                put(gap - length, (*content, length), take)
                left -= take
            else:
                each = min(size // length, left)
                n = left // each
                put(size - each * length, (length,) * each, n)
                left -= n * each
    return sum(groups.values(), Counter())


def plan(histogram: dict[int, int], size: int) -> Counter:
    """Configurations and how often each is used; together they hold each length exactly as often as it occurs.

    Best-fit alone is kept where the rounded solution of the program needs no fewer sequences.
    """
    left = +Counter(histogram)
    whole = Counter({(size,): left.pop(size)} if size in left else {})
    if not left:
        return whole
    simple = best_fit(left, size)
    rounded: Counter = Counter()
    for config, uses in fractional_packing(left, size, simple):
        need = Counter(config)
        n = min(int(uses + 1e-6), *(left[length] // k for length, k in need.items()))
        if n > 0:
            rounded[config] += n
            for length, k in need.items():
                left[length] -= n * k
    with_program = rounded + best_fit(+left, size)
    return whole + min(with_program, simple, key=lambda c: sum(c.values()))


@dataclass(frozen=True)
class Slots:
    """Where the pieces of each length go: the k-th piece of a length falls into one of its ranges.

    ``first`` holds ``length * 2**40 + k`` of each range's first piece, in order.
    """

    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    @classmethod
    def of(cls, configurations: Counter) -> Slots:
        taken: Counter = Counter()
        rows, sequence = [], 0
        for config, n in sorted(configurations.items()):
            offset = 0
            for length in config:
                rows.append(((length << 40) + taken[length], sequence, offset))
                taken[length] += n
                offset += length
            sequence += n
        table = np.array(sorted(rows), np.int64).reshape(-1, 3)
        return cls(table[:, 0].copy(), table[:, 1].copy(), table[:, 2].copy())

    def place(self, length: np.ndarray, k: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = (length << 40) + k
        at = np.searchsorted(self.first, key, side="right") - 1
        return self.sequence[at] + key - self.first[at], self.offset[at]


def pieces(docs: DataFrame, vocabulary: Vocabulary, size: int, end_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each document's ids and ``end_id``, cut where longer than ``size``.

    All pieces but the first are ``size`` long.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = vocabulary.encoder()
        for b in batches:
            rows = []
            for doc_id, text in zip(b["doc_id"], b["text"], strict=True):
                ids = np.append(encode(text or ""), end_id).astype("<u4")
                ends = range((len(ids) - 1) % size + 1, len(ids) + 1, size)
                start = 0
                for piece, end in enumerate(ends):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start = end
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, vocabulary: Vocabulary, size: int = 2048, parts: int = 256) -> DataFrame:
    """The pieces of all documents with their ``sequence_id`` and ``offset`` there.

    Null and empty texts are one piece that holds the end id only.  Pieces of one length are
    numbered within ``parts`` hash parts, so that a frequent length is spread over tasks; the
    plan sees one count for each length, at most ``size``.
    """
    cut = stored(pieces(docs, vocabulary, size), "pieces").withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    sums = stored(cut.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    histogram = {r["length"]: r["n"] for r in sums.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = Slots.of(plan(histogram, size))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    numbered = (cut.withColumn("k", F.row_number().over(order) - 1).join(starts, ["length", "part"])
                .withColumn("k", F.col("k") + F.col("before")).drop("part", "before"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            sequence, offset = slots.place(b["length"].to_numpy(np.int64), b["k"].to_numpy(np.int64))
            yield b.drop(columns="k").assign(sequence_id=sequence, offset=offset).astype({"doc_id": "Int64"})

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return numbered.select(*names, "k").mapInPandas(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
