"""Prices at given times, and what they tell of the holdings: profit by day, and swings by hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.functions import times
from marketpulse.functions.asof import with_latest
from marketpulse.functions.scans import DEFAULT_ROWS_PER_CHUNK
from marketpulse.operators.portfolio import currency_key


def _usable(price: str) -> Column:
    return (F.col(price) > 0) & (F.col(price) < float("inf"))  # NaN is above all numbers


def with_price(asked: DataFrame, ticks: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """``asked`` (``asset_id, at``, ...) with ``price``: the asset's newest usable one before ``at``.

    When none is earlier, the asset's first price counts.  Prices that are null, 0, negative or not finite aren't usable; of
    ticks at one time the lowest ``seq`` counts.  Null for assets without a usable price.
    """
    held = ticks.where(_usable("price")).join(asked.select("asset_id").distinct(), "asset_id", "left_semi")
    found = with_latest(asked, "at", held, "updated_at", ["asset_id"], F.struct("price"), F.struct("seq"), "_found",
                        inclusive=False, rows_per_chunk=rows_per_chunk)
    first = held.groupBy("asset_id").agg(F.min_by("price", F.struct("updated_at", "seq")).alias("_first"))
    return found.join(first, "asset_id", "left").select(*asked.columns, F.coalesce("_found.price", "_first").alias("price"))


def daily_profit(ledger: DataFrame, ticks: DataFrame, first_day: dt.date, last_day: dt.date,
                 rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """``currency, day, amount, value, open_value, inflow, profit`` for each day and holding entered by its end.

    A day's profit is what its end is worth, less what its start was worth and what was added at the prices of the time.
    Null amounts count as 0.  Without any price of the currency the last four are null.
    """
    before = F.lit(first_day - dt.timedelta(days=1))
    entries = ledger.select(currency_key("currency").alias("asset_id"), F.col("entered_at").alias("at"),
                            F.coalesce("amount", F.lit(0.0)).alias("amount"),
                            F.greatest(times.utc_date("entered_at"), before).alias("day")).where(F.col("day") <= F.lit(last_day))
    days = F.explode(F.sequence(before, F.lit(last_day)))
    ends = entries.groupBy("asset_id").agg(F.min("day").alias("_since")).select("asset_id", "_since", days.alias("day")).where("day >= _since")
    end = F.timestamp_seconds((F.unix_date("day") + 1).cast("long") * 86_400)
    asked = (entries.where(F.col("day") > before).select("asset_id", "at", "day", "amount")
             .unionByName(ends.select("asset_id", "day", end.alias("at")), allowMissingColumns=True))
    priced = with_price(asked, ticks, rows_per_chunk)
    # the balance before the first day needs no price
    opening = entries.where(F.col("day") == before).select("asset_id", "day", "amount", F.lit(None).cast("double").alias("price"))
    is_end = F.col("amount").isNull()
    per_day = priced.select("asset_id", "day", "amount", "price").unionByName(opening).groupBy("asset_id", "day").agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("added"), F.coalesce(F.sum(F.col("amount") * F.col("price")), F.lit(0.0)).alias("inflow"),
        F.max(F.when(is_end, F.col("price"))).alias("price"))
    along = Window.partitionBy("asset_id").orderBy("day")
    valued = (per_day.withColumn("amount", F.sum("added").over(along.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("value", F.col("amount") * F.col("price"))
              .withColumn("open_value", F.when(F.col("price").isNotNull(), F.lag("value", 1, 0.0).over(along)))
              .withColumn("inflow", F.when(F.col("price").isNotNull(), F.col("inflow"))))
    return valued.where(F.col("day") > before).select(
        F.col("asset_id").alias("currency"), "day", "amount", "value", "open_value", "inflow",
        (F.col("value") - F.col("open_value") - F.col("inflow")).alias("profit"))


def hourly_prices(assets: DataFrame, ticks: DataFrame, as_of: Column, days: int, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """``assets`` (``asset_id``, ...) at every full hour ``at`` of the last ``days`` up to ``as_of``, with its ``price`` then."""
    start = as_of - F.make_dt_interval(F.lit(days))
    hours = F.explode(F.sequence(start, as_of, F.make_dt_interval(F.lit(0), F.lit(1))))
    return with_price(assets.withColumn("at", hours), ticks, rows_per_chunk)


def risk_shares(holdings: DataFrame, ticks: DataFrame, as_of: Column, days: int, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """``currency, amount, value, volatility, risk_share`` of each holding that has a price.

    ``volatility`` is the standard deviation of the hourly changes of its worth.  ``risk_share`` is the covariance of
    these with the changes of the whole portfolio over the latter's variance, so that the shares sum to 1; null if the portfolio
    never changes.  Each holding meets the portfolio's one row an hour, not the other holdings.
    """
    held = holdings.select(F.col("currency").alias("asset_id"), "amount")
    worth = F.col("amount") * F.col("price")
    hours = hourly_prices(held, ticks, as_of, days, rows_per_chunk).where("price is not null").withColumn("worth", worth)
    along = Window.partitionBy("asset_id").orderBy("at")
    changes = hours.withColumn("change", F.col("worth") - F.lag("worth").over(along))
    totals = changes.groupBy("at").agg(F.sum("change").alias("total"))
    joined = changes.join(totals, "at")
    shares = joined.groupBy(F.col("asset_id").alias("currency")).agg(
        F.first("amount").alias("amount"), F.max_by("worth", "at").alias("value"), F.stddev_pop("change").alias("volatility"),
        F.covar_pop("change", "total").alias("_with"), F.var_pop(F.when(F.col("change").isNotNull(), F.col("total"))).alias("_all"))
    return shares.select("currency", "amount", "value", "volatility", F.when(F.col("_all") > 0, F.col("_with") / F.col("_all")).alias("risk_share"))


def reconciled_prices(ticks: DataFrame, quotes: DataFrame, exchanges: DataFrame, max_age_seconds: float,
                      rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Every priced tick beside the newest quote of its asset on a listed exchange, at most ``max_age_seconds`` older.

    Of quotes at one time the first exchange by name counts, then the lower price.  ``gap_pct`` is how far the tick is above the
    quote; null, as the quote's columns, without such a quote.
    """
    listed = quotes.where(_usable("price")).join(exchanges.select("exchange_id"), "exchange_id", "left_semi")
    sent = listed.select(F.col("base_asset").alias("asset_id"), "exchange_id", F.col("updated_at").alias("quoted_at"), F.col("price").alias("quote_price"))
    priced = ticks.where("price is not null").select("seq", "asset_id", "updated_at", "price")
    found = with_latest(priced, "updated_at", sent, "quoted_at", ["asset_id"], F.struct("exchange_id", "quoted_at", "quote_price"),
                        F.struct("exchange_id", "quote_price"), "_quote", rows_per_chunk=rows_per_chunk)
    age = F.unix_micros("updated_at") - F.unix_micros("_quote.quoted_at")
    fresh = found.withColumn("_quote", F.when(age <= int(max_age_seconds * 1_000_000), F.col("_quote")))
    gap = (F.col("price") - F.col("quote_price")) * 100 / F.col("quote_price")
    return fresh.select("seq", "asset_id", "updated_at", "price", "_quote.*").withColumn("gap_pct", gap)
