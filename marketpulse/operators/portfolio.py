"""Holdings and portfolio value: ledger folding, valuation, minute series and allocation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.functions import prices as P
from marketpulse.functions import times
from marketpulse.functions.scans import DEFAULT_ROWS_PER_CHUNK, running_sum


def currency_key(code: Column | str) -> Column:
    """Ledger codes compare trimmed of surrounding white space and upper-cased."""
    c = F.col(code) if isinstance(code, str) else code
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def fold_ledger(ledger: DataFrame) -> DataFrame:
    """One balance per currency: the sum of non-null amounts (0 if none); zero and negative stay."""
    return (ledger.withColumn("currency", currency_key("currency"))
            .groupBy("currency").agg(
                F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"),
                F.count(F.lit(1)).alias("n_entries"),
                F.max("entered_at").alias("last_entered_at")))


def balance_history(ledger: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Each currency's running balance after every entry, in ``(entered_at, entry_id)`` order."""
    keyed = ledger.withColumn("currency", currency_key("currency")).select("entry_id", "currency", "entered_at",
                                                                           "amount")
    out = running_sum(keyed, ["currency"], ["entered_at", "entry_id"], F.col("amount"),
                      F.unix_micros(F.col("entered_at")), rows_per_chunk, out="balance")
    return out.select("entry_id", "currency", "entered_at", "amount", "balance")


def value_ticks(ticks: DataFrame, holdings: DataFrame) -> DataFrame:
    """``price * amount`` for every priced tick of a held asset (ticks already windowed)."""
    h = holdings.select(F.col("currency").alias("asset_id"), "amount")
    t = ticks.where(F.col("price").isNotNull())
    return t.join(h, "asset_id").select("seq", "asset_id", "updated_at", "price", "amount",
                                        (F.col("price") * F.col("amount")).alias("value"))


def minute_max_value(valued: DataFrame) -> DataFrame:
    """Highest position value per asset and UTC minute, and how many ticks it saw."""
    return valued.groupBy("asset_id", times.utc_minute("updated_at").alias("minute")).agg(
        F.max("value").alias("max_value"), F.count(F.lit(1)).alias("n_ticks"))


def portfolio_series(minute_max: DataFrame) -> DataFrame:
    """Portfolio value per minute: the sum over assets that ticked in it, in time order."""
    return (minute_max.groupBy("minute")
            .agg(F.sum("max_value").alias("total_value"), F.count(F.lit(1)).alias("n_assets"))
            .orderBy("minute"))


def value_holdings(holdings: DataFrame, latest: DataFrame, listed: Column) -> DataFrame:
    """Value each holding at its best listed exchange price in the newest USDT row.

    ``latest`` has ``base_asset, prices``; ``listed`` is an array of listed
    exchange ids.  Holdings without a row or a positive listed price keep
    value 0 and an empty venue.
    """
    q = latest.select(F.col("base_asset").alias("currency"), "prices")
    j = holdings.select("currency", "amount").join(q, "currency", "left").withColumn("_listed", listed)
    pos = P.positive_entries(F.col("prices"), F.col("_listed"))
    best = P.best_price(pos)
    j = j.withColumn("price", best).withColumn("venue", F.coalesce(P.first_exchange_at(pos, best), F.lit("")))
    value = F.when(F.col("price").isNotNull(), F.round(F.col("amount") * F.col("price"), 2)).otherwise(F.lit(0.0))
    return j.select("currency", "amount", "venue", "price", value.alias("value"),
                    F.concat(F.col("currency"), F.lit("/"), F.col("venue")).alias("label"))


def _chosen(valued: DataFrame) -> Column:
    """The holding with the greatest positive value, ties to the lowest currency (lazy scalar)."""
    pick = F.min_by(F.struct("currency", "label", "value"), F.struct(-F.col("value"), F.col("currency")))
    return valued.where(F.col("value") > 0).agg(pick.alias("c")).scalar()


def largest_holding(valued: DataFrame) -> DataFrame:
    """Exactly one row: label, position in currency order (from 0) and value of the largest holding."""
    v = valued.withColumn("_c", _chosen(valued))
    row = v.agg(
        F.first(F.col("_c")).alias("_c"),
        F.count(F.when(F.col("currency") < F.col("_c.currency"), 1)).alias("_pos"),
    )
    return row.select(
        F.when(F.col("_c").isNotNull(), F.col("_c.label")).otherwise(F.lit("")).alias("label"),
        F.when(F.col("_c").isNotNull(), F.col("_pos")).otherwise(F.lit(0)).cast("int").alias("position"),
        F.when(F.col("_c").isNotNull(), F.col("_c.value")).otherwise(F.lit(0.0)).alias("value"),
    )


def allocation_share(valued: DataFrame) -> DataFrame:
    """Each positively valued holding's percent of the total, to one decimal, with the largest flagged."""
    pos = valued.where(F.col("value") > 0)
    total = pos.agg(F.sum("value")).scalar()
    chosen = _chosen(valued)
    return pos.select("currency", "label", "value",
                      F.round(F.col("value") * 100.0 / total, 1).alias("share_pct"),
                      F.coalesce(F.col("currency") == chosen["currency"], F.lit(False)).alias("is_largest"))


def watchlist(ledger: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Assets to watch: every ledger currency from its first entry, whether the feed has it, and its first poll."""
    watch = (ledger.withColumn("asset_id", currency_key("currency"))
             .groupBy("asset_id").agg(F.min("entered_at").alias("watched_from")))
    polls = snapshots.select("asset_id", "poll_id", "polled_at").dropDuplicates()
    hits = (polls.join(watch, "asset_id")
            .groupBy("asset_id").agg(
                F.lit(True).alias("in_feed"),
                F.min(F.when(F.col("polled_at") >= F.col("watched_from"), F.col("poll_id"))).alias("first_poll_id")))
    out = watch.join(hits, "asset_id", "left")
    return out.select("asset_id", "watched_from", F.coalesce(F.col("in_feed"), F.lit(False)).alias("in_feed"),
                      "first_poll_id")
