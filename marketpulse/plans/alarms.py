"""Alarm jobs over the stored pair rows: open lists, matches, fire-once completion and alert text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpulse import session
from marketpulse.operators import alarms as AL
from marketpulse.sources import feed, sinks, tables

ALARM_COLUMNS = ["alarm_id", "asset_id", "market", "target_price", "completed", "created_at"]


def open_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watched asset, its open alarms as a sorted list of exchange and target."""
    return AL.alarm_lists(tables.alarms(spark, data_dir))


def match_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert the stored pair rows raise against the open alarms, replayed in one batch."""
    rows = feed.stored_matrix(tables.messages(spark, data_dir))
    return AL.match_alarms(rows, tables.alarms(spark, data_dir))


def complete_alarms(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Close each open alarm at its first match and publish the updated alarm table.

    The alarm table's new version keeps every alarm, keyed by ``alarm_id``, with
    ``completed`` set for the ones that fired.
    """
    target = target or session.fresh_dir(spark, "alarms")
    alarms = tables.alarms(spark, data_dir)
    state = AL.complete_alarms(alarms, match_alarms(spark, data_dir))
    sinks.write_version(state.select(*ALARM_COLUMNS, "fired_seq"), target)
    return sinks.read_current(spark, target).select("alarm_id", "fired_seq", "completed")


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One readable sentence per raised alert."""
    return AL.alert_messages(match_alarms(spark, data_dir))
