"""Exact top-k search over integer vectors with a bit-sliced index.

The index cuts the rows into blocks.  In a block every bit of every component is
one bitmap over the rows (a slice).  A query's inner product with all rows of a
block is a sum of slices, added with bitwise full adders, and comes out as slices
again.  The best rows are then selected from the most significant score slice
downward; rows that are equal at the boundary are settled by their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.llm.common import stored

Planes = list[np.ndarray]


def quantised(vector: Column, scale: int = 256) -> Column:
    """Each component x as floor(scale * x); null if the vector or a component is null or not finite."""
    vector = vector.cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x * scale)))


def slices(values: np.ndarray) -> np.ndarray:
    """``[component, bit, word]``: bitmaps over the rows of ``values`` (not negative; rows, components)."""
    bits = max(int(values.max(initial=0)).bit_length(), 1)
    rows = np.zeros((-(-len(values) // 64) * 64, values.shape[1]), np.int64)
    rows[:len(values)] = values
    planes = [np.packbits((rows.T >> b & 1).astype(np.uint8), axis=1, bitorder="little") for b in range(bits)]
    return np.ascontiguousarray(np.stack(planes, axis=1)).view(np.uint64)


def add_slices(columns: dict[int, list[np.ndarray]]) -> Planes:
    """The sum of bitmaps as slices, the least significant first; ``columns[w]`` holds arrays of bitmaps that weigh 2^w.

    Three bitmaps of one weight become one of this weight and a carry, until one is left.
    """
    out, w = [], 0
    while w <= max(columns, default=-1):
        parts = columns.pop(w, [])
        if not parts:
            out.append(None)
            w += 1
            continue
        own = np.concatenate(parts)
        while len(own) > 1:
            n = max(len(own) // 3, 1)
            a, b = own[:n], own[n:2 * n]
            if len(own) == 2:
                own, carry = a ^ b, a & b
            else:
                c = own[2 * n:3 * n]
                half = a ^ b
                own, carry = np.concatenate([half ^ c, own[3 * n:]]), (a & b) | (half & c)
            columns.setdefault(w + 1, []).append(carry)
        out.append(own[0])
        w += 1
    words = next((len(x) for x in out if x is not None), 0)
    return [np.zeros(words, np.uint64) if x is None else x for x in out]


def top_rows(score: Planes, among: np.ndarray, k: int) -> np.ndarray:
    """Numbers of the ``k`` rows of ``among`` (a bitmap) with the highest score, lower rows first at the boundary."""
    sure, equal = np.zeros_like(among), among
    for plane in reversed(score):
        high = equal & plane
        found = int(np.bitwise_count(sure | high).sum())
        if found >= k:
            equal = high
        else:
            sure, equal = sure | high, equal & ~plane
    first = _rows(sure)
    return np.concatenate([first, _rows(equal)[:k - len(first)]])


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


class Block:
    """Rows of the index, in order of their ids, as slices of the components less their block's least value."""

    def __init__(self, ids: np.ndarray, least: np.ndarray, planes: np.ndarray):
        self.ids, self.least = ids, least
        self.planes = np.stack([planes, ~planes])  # the complement counts down: it serves negative factors
        self.top = (1 << planes.shape[1]) - 1
        self.all = np.packbits(np.arange(planes.shape[2] * 64) < len(ids), bitorder="little").view(np.uint64)

    def search(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the block's ``k`` best rows other than ``own_id``."""
        size = max(len(query), len(self.least))  # of vectors that differ in length, the shorter one ends in zeros
        query = np.pad(query, (0, size - len(query)))[:len(self.least)]
        factor, negative = np.abs(query), (query < 0).astype(np.int64)
        columns: dict[int, list[np.ndarray]] = {}
        for j in range(int(factor.max(initial=0)).bit_length()):
            at = np.flatnonzero(factor >> j & 1)
            for b in range(self.planes.shape[2]):
                columns.setdefault(j + b, []).append(self.planes[negative[at], at, b])
        columns = {w: parts for w, parts in columns.items() if sum(map(len, parts))}
        score = add_slices(columns)
        among = self.all.copy()
        for row in np.flatnonzero(self.ids == own_id):
            among[row // 64] &= ~np.uint64(1 << (int(row) % 64))
        rows = top_rows(score, among, k)
        sums = np.zeros(len(rows), np.int64)
        for w, plane in enumerate(score):
            sums += (plane[rows // 64] >> (rows % 64).astype(np.uint64) & np.uint64(1)).astype(np.int64) << w
        return self.ids[rows], sums + int(query @ self.least) - int(factor[query < 0].sum()) * self.top


def build_index(vectors: DataFrame, block_rows: int = 16384) -> DataFrame:
    """``part, ids, least, planes, bits``: a row for each block of ``vectors`` (``vec_id, vector`` of integers)."""
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _chunks(batches, block_rows):
            rows = rows.sort_values("vec_id")
            values = _matrix(rows["vector"])
            least = values.min(axis=0, initial=0)
            planes = slices(values - least)
            yield pd.DataFrame({"ids": [rows["vec_id"].to_numpy()], "least": [least], "planes": [planes.tobytes()], "bits": [planes.shape[1]]})

    found = vectors.select("vec_id", "vector").mapInPandas(blocks, "ids array<long>, least array<long>, planes binary, bits int")
    return found.select(F.monotonically_increasing_id().alias("part"), "*")


def _chunks(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    held: list[pd.DataFrame] = []
    for b in batches:
        held.append(b)
        while sum(map(len, held)) >= size:
            rows = pd.concat(held)
            yield rows[:size]
            held = [rows[size:]]
    if sum(map(len, held)):
        yield pd.concat(held)


def _matrix(vectors: pd.Series) -> np.ndarray:
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)), np.int64)
    for row, v in zip(out, vectors, strict=True):
        row[:len(v)] = v
    return out


def search(vectors: DataFrame, is_query: Column, k: int = 5, block_rows: int = 16384, query_rows: int = 128) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``vector`` (integers, as :func:`quantised` gives them); queries
    are the rows that ``is_query`` selects by ``vec_id``, and are not found by themselves.  Equal scores rank by the smaller id.
    Rows without an id or a vector take no part.  Of rows that repeat an id, the one with the
    least vector counts; a shorter vector counts as if it ended in zeros.  Scores must fit 63 bits.

    Every block of queries meets every block of the index once, whatever the number of either.  Both are dealt over a grid:
    a block of the index is copied along its row and a block of queries along its column, so that a cell holds a few
    of each.  The copies only pass through shuffles.  Spark sees how small the blocks are before they are copied, and
    would broadcast all copies of one side from the driver; the merge hint rules that out.
    """
    usable = stored(vectors.where("vec_id is not null and vector is not null")
                    .groupBy("vec_id").agg(F.min("vector").alias("vector")), "integer-vectors")
    index = stored(build_index(usable, block_rows), "bit-sliced-index")
    groups = max(usable.where(is_query).count() // query_rows, 1)
    blocks = index.count()
    height = max(min(blocks, 128), blocks // 8, 1)  # queries are copied more often than the index, as they are fewer
    width = max(min(groups, 128 // height), groups // 512, 1)

    def line(key: str, size: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(size)).cast("int")

    def every(size: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(size - 1)))

    asked = (usable.where(is_query).groupBy(line("vec_id", groups).alias("group"))
             .agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
             .select("queries", (F.col("group") % width).alias("column"), every(height).alias("row")))
    held = index.select("*", line("part", height).alias("row"), every(width).alias("column"))
    cells = height * width
    met = asked.repartition(cells, "row", "column").hint("merge").join(held.repartition(cells, "row", "column"), ["row", "column"])

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for r in b.itertuples():
                least = np.asarray(r.least, np.int64)
                planes = np.frombuffer(r.planes, np.uint64).reshape(len(least), r.bits, -1)
                block = Block(np.asarray(r.ids, np.int64), least, planes)
                found = [(q["vec_id"], *block.search(q["vec_id"], np.asarray(q["vector"], np.int64), k)) for q in r.queries]
                yield pd.DataFrame({"query_id": np.repeat([q for q, _, _ in found], [len(ids) for _, ids, _ in found]),
                                    "vec_id": np.concatenate([ids for _, ids, _ in found]),
                                    "score": np.concatenate([scores for _, _, scores in found])})

    found = met.select("ids", "least", "planes", "bits", "queries").mapInPandas(best, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
