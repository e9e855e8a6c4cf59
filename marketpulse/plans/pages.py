"""Loading landed JSON pages into the typed tables that the other jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.functions import times
from marketpulse.sources import pages, sinks, tables


def load_feed_pages(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load all pages below ``folder`` into ``asset_snapshots`` and ``quote_polls`` in the new folder ``target``.

    Fails if a poll lacks a page.  Returns the loaded records of both kinds, an asset's ``updated_at`` read as UTC.
    """
    landed = pages.read_pages(spark, folder)
    pages.check_links(landed)
    sinks.write_table(pages.asset_records(landed), tables.table_path(target, "asset_snapshots"))
    sinks.write_table(pages.quote_records(landed), tables.table_path(target, "quote_polls"))
    shared = ["price", "change_24h", "volume_24h", "status", "updated_at"]
    none = F.lit(None).cast("string")
    assets = tables.snapshots(spark, target).withColumn("updated_at", times.parse_iso_utc("updated_at")).select(
        F.lit("asset").alias("kind"), "poll_id", "asset_id", none.alias("exchange_id"), none.alias("quote_asset"), *shared)
    quotes = tables.quotes(spark, target).select(
        F.lit("quote").alias("kind"), "poll_id", F.col("base_asset").alias("asset_id"), "exchange_id", "quote_asset", *shared)
    return assets.unionByName(quotes)
