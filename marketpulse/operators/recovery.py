"""How deep falls went on and when the price was back.

Looking for the first later tick at a given price would pair every fall with all later ticks.  Instead each asset's ticks are
cut into time ranges.  A fall is searched in its own range, then among the ranges' highest prices, then in the one range
that reaches its price.  Within a task, blocks of 1, 2, 4, ... ticks with their highest price let a search skip what is too low.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.functions.scans import CHUNK, chunk_width

RUNS_PER_PART = 1_000_000
_SEARCH = "asset_id string, group_id long, part long, _chunk long, after long, target double, found long, low double"


class Blocks:
    """The highest and lowest values of aligned blocks of 1, 2, 4, ... positions."""

    def __init__(self, high: np.ndarray, low: np.ndarray) -> None:
        spare = (1 << max(len(high) - 1, 0).bit_length()) - len(high)
        self.high = [np.append(high, np.full(spare, -np.inf))]
        self.low = [np.append(low, np.full(spare, np.inf))]
        while len(self.high[-1]) > 1:
            self.high.append(self.high[-1].reshape(-1, 2).max(axis=1))
            self.low.append(self.low[-1].reshape(-1, 2).min(axis=1))

    def reach(self, start: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first position from ``start`` on whose high is at least ``target`` (-1: none), and the least low before it."""
        at, least = start.copy(), np.full(len(start), np.inf)
        level = np.full(len(start), -1)

        def test(i: np.ndarray, k: int) -> np.ndarray:
            """Moves the searches ``i`` past their block at level ``k`` where it is too low; those that stay."""
            stays = self.high[k][at[i]] >= target[i]
            passed = i[~stays]
            least[passed] = np.minimum(least[passed], self.low[k][at[passed]])
            at[passed] += 1
            return i[stays]

        top = len(self.high) - 1
        for k in range(top + 1):
            level[test(np.flatnonzero((level < 0) & (at < len(self.high[k])) & ((at % 2 == 1) | (k == top))), k)] = k
            if k < top:
                at[level < 0] //= 2
        for k in range(top - 1, -1, -1):
            below = np.flatnonzero(level > k)
            at[below] *= 2
            test(below, k)
        return np.where(level < 0, -1, at), least


def _searched(asks: DataFrame, points: DataFrame, keys: Sequence[str], result: str, inclusive: bool = False) -> DataFrame:
    """``asks`` with ``result`` set to the first ``at`` beyond ``after`` whose ``high`` is at least ``target``, unless already found.

    ``low`` falls to the least one passed on the way; with ``inclusive`` that at ``after`` itself counts.  Points go only to tasks
    that ask for them, and a task gets the falls of at most ``RUNS_PER_PART`` runs.
    """
    def search(asked: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        todo = asked["found"].isna().to_numpy()
        if near.empty or not todo.any():
            return asked
        near = near.sort_values("at")
        times, low = near["at"].to_numpy(np.int64), near["low"].to_numpy(float)
        after = asked.loc[todo, "after"].to_numpy(np.int64)
        start = np.searchsorted(times, after, side="right")
        at, least = Blocks(near["high"].to_numpy(float), low).reach(start, asked.loc[todo, "target"].to_numpy(float))
        if inclusive:
            same = np.maximum(start - 1, 0)
            least = np.where(times[same] == after, np.minimum(least, low[same]), least)
        values, lows = asked[result].to_numpy(float, copy=True), asked["low"].to_numpy(float, copy=True)
        values[todo] = np.where(at < 0, np.nan, times[at])
        lows[todo] = np.fmin(lows[todo], least)
        return asked.assign(**{result: pd.array(values, "Int64"), "low": lows})

    on = [*keys, "part"]
    near = points.join(asks.where("found is null").select(*on).distinct(), list(keys)).select(*on, "at", "high", "low")
    near = near.toDF(*near.columns)  # own columns, since both sides come from the same falls
    return asks.groupBy(*on).cogroup(near.groupBy(*on)).applyInPandas(search, _SEARCH).checkpoint()


def fall_recovery(bounds: DataFrame, ticks: DataFrame, threshold: float = 10.0, rows_per_chunk: int = 1_000_000) -> DataFrame:
    """Runs of ``bounds`` that fell more than ``threshold`` percent, with ``low_price, recovered_at, hours_down``.

    ``recovered_at`` is the first time after the run's last tick at which any tick has at least the run's first price, and
    ``low_price`` the least price from that last tick until then, or until the end of the history; ``recovered_at`` and
    ``hours_down`` are null for falls that never recovered.  Prices that are null or NaN don't count.
    """
    falls = bounds.where(F.col("change_pct") < -threshold).select(
        "asset_id", "group_id", "first_at", "last_at", "first_price", "last_price", "change_pct").checkpoint()
    points = (ticks.where("price is not null and not isnan(price)").groupBy("asset_id", F.unix_micros("updated_at").alias("at"))
              .agg(F.max("price").alias("high"), F.min("price").alias("low")))
    width = chunk_width(points, F.col("at"), rows_per_chunk)
    points = points.withColumn(CHUNK, F.floor(F.col("at") / width))
    ranges = points.groupBy("asset_id", F.col(CHUNK).alias("at")).agg(F.max("high").alias("high"), F.min("low").alias("low"))
    nothing = F.lit(None)
    asks = falls.select("asset_id", "group_id", F.floor(F.col("group_id") / RUNS_PER_PART).alias("part"),
                        F.floor(F.unix_micros("last_at") / width).alias(CHUNK), F.unix_micros("last_at").alias("after"),
                        F.col("first_price").alias("target"), nothing.cast("long").alias("found"), nothing.cast("double").alias("low"))
    own = _searched(asks, points, ["asset_id", CHUNK], "found", inclusive=True)
    later = _searched(own.withColumn("after", F.col(CHUNK)), ranges, ["asset_id"], CHUNK)
    done = _searched(later.withColumn("after", F.lit(-2**63).cast("long")), points, ["asset_id", CHUNK], "found")
    found = done.select("asset_id", "group_id", F.col("low").alias("low_price"), F.timestamp_micros("found").alias("recovered_at"))
    hours = (F.unix_micros("recovered_at") - F.unix_micros("last_at")) / 3.6e9
    return falls.join(found, ["asset_id", "group_id"]).withColumn("hours_down", hours)
