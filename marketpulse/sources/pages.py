"""Polls as the feed's web interface delivers them: JSON pages of nested records, linked by ``next``.

All pages below a folder are read side by side, in any order and of any size.  The links aren't followed; they tell
whether a page is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.functions import times
from marketpulse.sources import tables

_ASSET = ("poll_id long, polled_at string, asset_id string, name string, price double, volume_24h double, change_1h double, "
          "change_24h double, change_7d double, status string, created_at string, updated_at string")
_QUOTE = ("poll_id long, polled_at string, exchange_id string, symbol string, base_asset string, quote_asset string, "
          "price_unconverted double, price double, change_24h double, spread double, volume_24h double, status string, "
          "created_at string, updated_at string")
PAGE_SCHEMA = f"page string, next string, assets array<struct<{_ASSET}>>, markets array<struct<{_QUOTE}>>"


class MissingPages(ValueError):
    """A page names a following one that has not been landed."""


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page below ``folder``: its name ``page``, that of the ``next`` one (empty on a poll's last), and its records."""
    return spark.read.schema(PAGE_SCHEMA).option("recursiveFileLookup", True).option("mode", "FAILFAST").json(folder)


def check_links(pages: DataFrame) -> None:
    """Raise :class:`MissingPages` unless every page that another one names is there."""
    named = pages.where("next <> ''").select(F.col("next").alias("page"))
    lost = named.join(pages.select("page"), "page", "left_anti").limit(5).collect()
    if lost:
        raise MissingPages(", ".join(r["page"] for r in lost))


def _records(pages: DataFrame, kind: str, columns: list[str], moments: list[str]) -> DataFrame:
    rows = pages.select(F.explode(kind).alias("r")).select("r.*")
    return rows.withColumns({c: times.parse_iso_utc(c) for c in moments}).select(*columns)


def asset_records(pages: DataFrame) -> DataFrame:
    """The asset records with the columns of ``asset_snapshots``; their own times stay as sent."""
    return _records(pages, "assets", tables.ASSET_SNAPSHOTS, ["polled_at"])


def quote_records(pages: DataFrame) -> DataFrame:
    """The quote records with the columns of ``quote_polls``."""
    return _records(pages, "markets", tables.QUOTE_POLLS, ["polled_at", "created_at", "updated_at"])
