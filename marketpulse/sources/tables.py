"""Readers for the stored market tables.

Every table is a Parquet dataset named ``<name>.parquet`` below a data folder.
Readers select the declared columns only, so Parquet column pruning and
predicate pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TICK_LOG = ["seq", "asset_id", "name", "price", "updated_at"]
ASSET_SNAPSHOTS = ["poll_id", "polled_at", "asset_id", "name", "price", "volume_24h", "change_1h",
                   "change_24h", "change_7d", "status", "created_at", "updated_at"]
QUOTE_POLLS = ["poll_id", "polled_at", "exchange_id", "symbol", "base_asset", "quote_asset",
               "price_unconverted", "price", "change_24h", "spread", "volume_24h", "status",
               "created_at", "updated_at"]
FEED_MESSAGES = ["seq", "topic", "msg_key", "payload", "published_at"]
HOLDING_LEDGER = ["entry_id", "currency", "amount", "entered_at"]
PRICE_ALARMS = ["alarm_id", "asset_id", "market", "target_price", "completed", "created_at"]
EXCHANGE_LIST = ["exchange_id", "display_name"]

COLUMNS = {
    "tick_log": TICK_LOG,
    "asset_snapshots": ASSET_SNAPSHOTS,
    "quote_polls": QUOTE_POLLS,
    "feed_messages": FEED_MESSAGES,
    "holding_ledger": HOLDING_LEDGER,
    "price_alarms": PRICE_ALARMS,
    "exchange_list": EXCHANGE_LIST,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    cols = COLUMNS.get(name)
    return df.select(*cols) if cols else df


def ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tick_log")


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "asset_snapshots")


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_polls")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_messages")


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holding_ledger")


def alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_alarms")


def exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exchange_list")
