"""Feed jobs: the quarantine report and the known-asset split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse import session
from marketpulse.operators import feed_checks as FC
from marketpulse.sources import sinks, tables


def feed_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and day: messages accepted, quarantined and dropped as repeats by ingestion."""
    return FC.quarantine_report(tables.messages(spark, data_dir))


def known_assets_only(spark: SparkSession, data_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Split valid messages into accepted (assets listed in the first poll) and rejected ones.

    The rejected messages are written to their own table under ``rejects_dir``
    (a new folder under the checkpoint root by default).
    """
    snaps = tables.snapshots(spark, data_dir)
    first_poll = snaps.agg(F.min("poll_id")).scalar()
    known = snaps.where(F.col("poll_id") == first_poll).select("asset_id")
    split = FC.known_assets_only(tables.messages(spark, data_dir), known)
    rejects_dir = rejects_dir or session.fresh_dir(spark, "rejected_messages")
    sinks.write_table(split.where(~F.col("accepted")), rejects_dir)
    return split
