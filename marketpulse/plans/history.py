"""Tick history jobs: compaction, range scans, candles, approximate monitors and feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse import session
from marketpulse.functions import times
from marketpulse.operators import history as H
from marketpulse.operators import runs
from marketpulse.sources import sinks, tables

DEDUPED_COLUMNS = ["seq", "asset_id", "name", "price", "updated_at", "day", "n_copies"]

# Hash buckets per day for the compacted write: enough that a busy day splits over many tasks.
DAY_BUCKETS = 1024


def dedupe_tick_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Compact the history to one tick per asset and time, the first arrival winning.

    The compacted table is written as a new version of ``target`` partitioned
    by UTC day; readers switch to it when its commit marker appears, and the
    old version is left in place for retention to remove.
    """
    target = target or session.fresh_dir(spark, "tick_history")
    deduped = H.dedupe_ticks(tables.ticks(spark, data_dir), day_buckets=DAY_BUCKETS)
    sinks.write_version(deduped, target, partition_by=["day"])
    return sinks.read_current(spark, target).select(*DEDUPED_COLUMNS)


def scan_tick_range(spark: SparkSession, data_dir: str, from_ts: str = "2025-03-02 00:00:00",
                    to_ts: str = "2025-03-03 00:00:00") -> DataFrame:
    """Stored ticks with ``from_ts <= updated_at < to_ts``; the bounds reach the Parquet scan."""
    t = tables.ticks(spark, data_dir)
    return t.where((F.col("updated_at") >= times.utc_literal(from_ts)) & (F.col("updated_at") < times.utc_literal(to_ts)))


def distinct_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every asset that has stored ticks, with its tick count and the time span they cover."""
    return H.asset_extent(tables.ticks(spark, data_dir))


def hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly open, high, low, close and count per asset over the de-duplicated ticks."""
    return H.hourly_candles(H.dedupe_ticks(tables.ticks(spark, data_dir)))


def approx_active_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct assets ticking per UTC hour."""
    return H.approx_active_assets(tables.ticks(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily 5th, 50th and 95th price percentiles per asset."""
    return H.approx_price_quantiles(tables.ticks(spark, data_dir))


def tick_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset and day: late, re-sent, unpriced and zero-priced ticks."""
    t = tables.ticks(spark, data_dir)
    return H.tick_quality(t, runs.segment_runs(t))
