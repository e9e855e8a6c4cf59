"""Price alarms: open alarm lists, matching pair rows against targets, completion and alert text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MATCH_COLUMNS = ["alarm_id", "seq", "asset_id", "market", "quote_asset", "updated_at", "price"]


def open_alarms(alarms: DataFrame) -> DataFrame:
    """Alarms not completed (null counts as open), with the exchange code trimmed and upper-cased."""
    market = F.upper(F.regexp_replace(F.col("market"), r"^\s+|\s+$", ""))
    return (alarms.where(~F.coalesce(F.col("completed"), F.lit(False)))
            .withColumn("market", market))


def alarm_lists(alarms: DataFrame) -> DataFrame:
    """Per asset with an open alarm: the count and a sorted list of ``(market, target_price)``."""
    o = open_alarms(alarms)
    items = F.sort_array(F.collect_list(F.struct("market", "target_price", "alarm_id")))
    g = o.groupBy("asset_id").agg(F.count(F.lit(1)).alias("n_open"), items.alias("_items"))
    targets = F.transform(F.col("_items"), lambda x: F.struct(x["market"].alias("market"),
                                                              x["target_price"].alias("target_price")))
    return g.select("asset_id", "n_open", targets.alias("targets"))


def match_alarms(rows: DataFrame, alarms: DataFrame) -> DataFrame:
    """Every (open alarm, pair row) where the alarm's exchange prices its asset strictly above target.

    ``rows`` are stored pair rows ``seq, base_asset, quote_asset, updated_at,
    prices``; only dollar-like quotes (code contains ``USD``) count, and an
    exchange missing from ``prices`` never matches.  An equi-join on the asset
    with the price test as a residual condition; adaptive execution splits a
    busy asset's partition.
    """
    o = open_alarms(alarms).where(F.col("target_price").isNotNull()).select(
        "alarm_id", "asset_id", "market", "target_price")
    r = rows.where(F.col("quote_asset").contains("USD")).select(
        "seq", F.col("base_asset").alias("asset_id"), "quote_asset", "updated_at", "prices")
    j = r.join(o, "asset_id").withColumn("price", F.try_element_at(F.col("prices"), F.col("market")))
    return j.where(F.col("price") > F.col("target_price")).select(*MATCH_COLUMNS)


def first_matches(matches: DataFrame) -> DataFrame:
    """For each alarm its match with the least ``seq``."""
    first = F.min_by(F.struct(*MATCH_COLUMNS[1:]), F.struct("seq", "market", "price"))
    return matches.groupBy("alarm_id").agg(first.alias("m")).select("alarm_id", "m.*")


def complete_alarms(alarms: DataFrame, matches: DataFrame) -> DataFrame:
    """Fire-once closing: each alarm's first matching ``seq`` and its resulting ``completed`` state."""
    first = matches.groupBy("alarm_id").agg(F.min("seq").alias("fired_seq"))
    j = alarms.join(first, "alarm_id", "left")
    done = F.coalesce(F.col("completed"), F.lit(False)) | F.col("fired_seq").isNotNull()
    return j.select("alarm_id", "fired_seq", done.alias("completed"), "asset_id", "market", "target_price",
                    "created_at")


def decimal_text(c):
    """A double written in plain decimal notation (no exponent), trailing zeros removed."""
    fixed = c.try_cast("decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(fixed, r"0+$", ""), r"\.$", "")
    return F.coalesce(trimmed, c.cast("string"))


def alert_messages(matches: DataFrame, *carried: str) -> DataFrame:
    """One sentence per alert naming asset, exchange and price, the message key (asset id bytes) and ``carried`` columns."""
    msg = F.format_string("Price alert: %s on %s is at %s, above the alarm's target",
                          F.col("asset_id"), F.col("market"), decimal_text(F.col("price")))
    return matches.select("alarm_id", "seq", "asset_id", "market", "price", msg.alias("message"),
                          F.encode(F.col("asset_id"), "UTF-8").alias("msg_key"), *carried)
