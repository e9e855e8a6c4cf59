"""Assets whose prices move together, hour by hour."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.functions.scans import DEFAULT_ROWS_PER_CHUNK
from marketpulse.operators.valuation import hourly_prices


def hourly_moves(ticks: DataFrame, as_of: Column, days: int, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """``asset_id, moves``: each priced asset's relative price changes over the hours of the last ``days``, in order.

    Assets that always change alike, such as those whose price stands still, are left out.
    """
    assets = ticks.where((F.col("price") > 0) & (F.col("price") < float("inf")) & F.col("asset_id").isNotNull()).select("asset_id").distinct()
    hours = hourly_prices(assets, ticks, as_of, days, rows_per_chunk)
    prices = hours.groupBy("asset_id").agg(F.transform(F.sort_array(F.collect_list(F.struct("at", "price"))), lambda x: x["price"]).alias("p"))
    later = F.slice("p", F.lit(2), F.size("p") - 1)
    moves = F.zip_with(later, F.slice("p", F.lit(1), F.size("p") - 1), lambda now, before: now / before - 1)
    return prices.select("asset_id", moves.alias("moves")).where(F.array_max("moves") > F.array_min("moves"))


def co_movers(moves: DataFrame, k: int = 5, assets_per_block: int = 500) -> DataFrame:
    """``asset_id, rank, other_id, correlation``: the ``k`` other assets whose moves correlate most with each asset's.

    Every pair is considered.  Assets are cut into blocks, each pair of blocks is one matrix product in one task, and of it only
    the ``k`` best of each asset go on.  Equal correlations rank by ``other_id``.
    """
    moves = moves.checkpoint()
    blocks = max(1, -(-moves.count() // assets_per_block))
    block = F.pmod(F.xxhash64("asset_id"), F.lit(blocks))
    packed = moves.groupBy(block.alias("block")).agg(F.collect_list("asset_id").alias("ids"), F.flatten(F.collect_list("moves")).alias("moves"))
    left = packed.select("ids", "moves", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    pairs = left.join(packed.select("block", F.col("ids").alias("other_ids"), F.col("moves").alias("other_moves")), "block")

    def unit(values: np.ndarray, n: int) -> np.ndarray:
        x = np.asarray(values, float).reshape(n, -1)
        x = x - x.mean(axis=1, keepdims=True)
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                others = np.asarray(r.other_ids, object)
                by_id = np.argsort(others)
                others = others[by_id]
                alike = unit(r.moves, len(r.ids)) @ unit(r.other_moves, len(others))[by_id].T
                alike[np.asarray(r.ids, object)[:, None] == others[None, :]] = -np.inf
                top = np.argsort(-alike, axis=1, kind="stable")[:, :k]
                found = pd.DataFrame({"asset_id": np.repeat(np.asarray(r.ids, object), top.shape[1]), "other_id": others[top].ravel(),
                                      "correlation": np.take_along_axis(alike, top, axis=1).ravel()})
                yield found[found["correlation"] > -np.inf]

    near = pairs.repartition(blocks * blocks).mapInPandas(best, "asset_id string, other_id string, correlation double")
    order = Window.partitionBy("asset_id").orderBy(F.desc("correlation"), "other_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("asset_id", "rank", "other_id", "correlation")
