"""As-of lookups: for each row the newest event of its key up to the row's time.

Rows and events are merged into one sequence for each key, and the last event before a row is carried along it, so
nothing is multiplied as in a join on a range of times.  Each key's sequence is cut into time ranges that tasks work
on side by side, however many rows a key has; a small table with the last event of each range tells what the
ranges after it begin with.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.functions.scans import CHUNK, DEFAULT_ROWS_PER_CHUNK, with_chunk


def with_latest(rows: DataFrame, at: str, events: DataFrame, time: str, keys: Sequence[str], value: Column, tie: Column,
                out: str = "latest", inclusive: bool = True, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """``rows`` with ``out``: ``value`` of the event with the greatest ``time`` up to ``at`` and equal ``keys``; null when none.

    ``value`` and ``tie`` are structs over ``events``; of events at one time the one with the least ``tie`` counts.  With
    ``inclusive`` off, only events before ``at`` count.  Rows with a null key or time get null, as do those whose events have
    one.  Events that repeat change nothing.
    """
    cols = rows.columns
    known = F.col(at).isNotNull()
    for key in keys:
        known &= F.col(key).isNotNull()
    asked = rows.select(*keys, F.unix_micros(at).alias("_at"), F.lit(inclusive).alias("_after"), F.struct(*cols).alias("_row"))
    seen = events.select(*keys, F.unix_micros(time).alias("_at"), F.lit(not inclusive).alias("_after"), tie.alias("_tie"), value.alias("_value"))
    seen = seen.dropna(subset=[*keys, "_at"])
    merged = asked.where(known).unionByName(seen, allowMissingColumns=True)
    merged = with_chunk(merged, F.col("_at"), rows_per_chunk)
    order = Window.partitionBy(*keys, CHUNK).orderBy("_at", "_after", F.col("_tie").desc())
    local = merged.withColumn("_local", F.last("_value", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    is_event = F.col("_value").isNotNull()
    newest = F.min_by("_value", F.when(is_event, F.struct(-F.col("_at"), F.col("_tie"))))
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = (merged.groupBy(*keys, CHUNK).agg(newest.alias("_newest"))
               .select(*keys, CHUNK, F.last("_newest", ignorenulls=True).over(before).alias("_carried")))
    found = (local.where(F.col("_row").isNotNull()).join(carried, [*keys, CHUNK])
             .select("_row.*", F.coalesce("_local", "_carried").alias(out)))
    return found.unionByName(rows.where(~known), allowMissingColumns=True)
