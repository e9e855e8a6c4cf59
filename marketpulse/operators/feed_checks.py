"""Checks over the raw feed: what ingestion accepts, quarantines or drops, and known-asset filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.functions import times
from marketpulse.sources import feed


def _outcomes(decoded: DataFrame, keys: list[str], asset_col: str) -> DataFrame:
    """Each message with ``outcome``: invalid, repeat (a lower seq has its key) or stored."""
    firsts = (decoded.where(F.col("valid")).groupBy(*keys).agg(F.min("seq").alias("_first")))
    j = decoded.join(firsts, keys, "left")
    outcome = (F.when(~F.col("valid"), F.lit("invalid"))
               .when(F.col("seq") == F.col("_first"), F.lit("stored")).otherwise(F.lit("repeat")))
    return j.select("seq", "topic", "published_at", F.col(asset_col).alias("asset_id"), "valid",
                    outcome.alias("outcome"))


def message_outcomes(messages: DataFrame) -> DataFrame:
    """Outcomes of both ingestion jobs for every tick and pair message."""
    ticks = _outcomes(feed.decode_ticks(messages), ["asset_id", "updated_at"], "asset_id")
    pairs = _outcomes(feed.decode_matrix(messages), ["base_asset", "quote_asset", "updated_at"], "base_asset")
    return ticks.unionByName(pairs)


def quarantine_report(messages: DataFrame) -> DataFrame:
    """Per topic and UTC day of publication: messages, invalid, repeats and stored."""
    o = message_outcomes(messages)
    return o.groupBy("topic", times.utc_date("published_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("outcome") == "invalid", 1)).alias("n_invalid"),
        F.count(F.when(F.col("outcome") == "repeat", 1)).alias("n_repeat"),
        F.count(F.when(F.col("outcome") == "stored", 1)).alias("n_stored"),
    )


def known_assets_only(messages: DataFrame, known: DataFrame) -> DataFrame:
    """Every valid message with ``accepted`` true when its asset (or pair base) is a known asset."""
    o = message_outcomes(messages).where(F.col("valid"))
    k = known.select("asset_id").dropDuplicates().withColumn("_known", F.lit(True))
    j = o.join(k, "asset_id", "left")
    return j.select("seq", "topic", "asset_id", F.coalesce(F.col("_known"), F.lit(False)).alias("accepted"))
