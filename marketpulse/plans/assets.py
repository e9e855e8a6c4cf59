"""Asset feed jobs: typed scans, time normalisation, leaderboards, change feeds, backfill, quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse import session
from marketpulse.operators import assets as A
from marketpulse.sources import sinks, tables


def scan_assets(spark: SparkSession, data_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Distinct snapshot rows with typed times; rows with unreadable update times are flagged.

    The flagged rows are also written aside to ``rejects_dir`` (a new folder
    under the checkpoint root by default) for inspection.
    """
    scanned = A.scan_assets(tables.snapshots(spark, data_dir))
    sinks.write_table(scanned.where(~F.col("time_ok")), rejects_dir or session.fresh_dir(spark, "unreadable_times"))
    return scanned


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct feed time text with its UTC timestamp and canonical text, or null when unreadable."""
    return A.normalize_timestamps(tables.snapshots(spark, data_dir))


def _poll_rows(spark: SparkSession, data_dir: str, poll_id: int | None) -> DataFrame:
    s = tables.snapshots(spark, data_dir)
    poll: Column = F.lit(poll_id).cast("long") if poll_id is not None else s.agg(F.max("poll_id")).scalar()
    return s.where(F.col("poll_id") == poll)


def top_volume(spark: SparkSession, data_dir: str, poll_id: int | None = None) -> DataFrame:
    """Five assets with the highest 24 h volume in one poll (default: the latest)."""
    return A.leaderboard(_poll_rows(spark, data_dir, poll_id), "top_volume")


def bottom_volume(spark: SparkSession, data_dir: str, poll_id: int | None = None) -> DataFrame:
    """Five assets with the lowest 24 h volume in one poll."""
    return A.leaderboard(_poll_rows(spark, data_dir, poll_id), "bottom_volume")


def top_change_1h(spark: SparkSession, data_dir: str, poll_id: int | None = None) -> DataFrame:
    """Five assets with the highest one-hour change in one poll."""
    return A.leaderboard(_poll_rows(spark, data_dir, poll_id), "top_change_1h")


def bottom_change_1h(spark: SparkSession, data_dir: str, poll_id: int | None = None) -> DataFrame:
    """Five assets with the lowest one-hour change in one poll."""
    return A.leaderboard(_poll_rows(spark, data_dir, poll_id), "bottom_change_1h")


def leaderboard_report(spark: SparkSession, data_dir: str, poll_id: int | None = None) -> DataFrame:
    """The four leaderboards of one poll in one long table."""
    return A.leaderboard_long(_poll_rows(spark, data_dir, poll_id))


def leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leaderboards of every poll, computed in one pass."""
    return A.leaderboard_history(tables.snapshots(spark, data_dir))


def asset_by_id(spark: SparkSession, data_dir: str, asset_id: str | None = None) -> DataFrame:
    """An asset's newest polled record; without ``asset_id``, every asset's newest record."""
    s = tables.snapshots(spark, data_dir)
    if asset_id is not None:
        s = s.where(F.col("asset_id") == F.lit(asset_id))
    return A.newest_record(s)


def changed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch change feed: per asset, rows whose update time text changed since the previous poll."""
    return A.changed_snapshots(tables.snapshots(spark, data_dir))


def backfill_ticks(spark: SparkSession, data_dir: str, mode: str = "plus") -> DataFrame:
    """Live ticks plus estimated ticks 1 h and 24 h back from each record's reported changes."""
    ticks = A.backfill_ticks(A.scan_assets(tables.snapshots(spark, data_dir)), mode)
    return ticks.select("poll_id", "asset_id", "lag_hours", "updated_at", "price")


def snapshot_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll: repeated, unpriced, badly timed and missing records."""
    return A.snapshot_quality(tables.snapshots(spark, data_dir))
