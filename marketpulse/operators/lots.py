"""Withdrawals matched to the oldest units added, with what they cost and brought in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.functions.scans import DEFAULT_ROWS_PER_CHUNK, carried_forward, running_sum
from marketpulse.operators.portfolio import currency_key
from marketpulse.operators.valuation import with_price

#: Shares of units below this are rounding errors of the running sums.
LEAST_AMOUNT = 1e-9


def lined_up_entries(ledger: DataFrame, ticks: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """``currency, is_added, start, entry``: where each entry's units lie among all units that its currency saw added, or withdrawn.

    ``entry`` has ``id, at, end, price``; the price is that of the time.  Entries line up by time, then id.  Those whose amount is
    null, 0 or not finite, or that lack a currency or time, are left out.
    """
    sized = ledger.where((F.abs("amount") > 0) & (F.abs("amount") < float("inf"))).select(
        currency_key("currency").alias("asset_id"), F.col("entered_at").alias("at"), "entry_id", F.abs("amount").alias("units"),
        (F.col("amount") > 0).alias("is_added")).dropna(subset=["asset_id", "at"])
    priced = with_price(sized, ticks, rows_per_chunk)
    lined = running_sum(priced, ["asset_id", "is_added"], ["at", "entry_id"], F.col("units"), F.unix_micros("at"), rows_per_chunk, out="end")
    return lined.select(F.col("asset_id").alias("currency"), "is_added", (F.col("end") - F.col("units")).alias("start"),
                        F.struct(F.col("entry_id").alias("id"), "at", "end", "price").alias("entry"))


def realized_gains(entries: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """One row for each withdrawal and addition that share units, first in, first out, from :func:`lined_up_entries`.

    A withdrawal may come before the addition that covers it.  Both sides are merged by where their units start; each start
    opens a stretch of units that belongs to the latest addition and the latest withdrawal so far, so no entry meets all
    others of its currency.
    """
    sides = entries.select("currency", "start", "is_added", F.when(F.col("is_added"), F.col("entry")).alias("added"),
                           F.when(~F.col("is_added"), F.col("entry")).alias("taken"), F.col("entry.end").alias("_end"))
    both = carried_forward(sides, ["currency"], ["start", "_end", "is_added"], ["added", "taken"], F.col("start"), rows_per_chunk)
    shared = both.withColumn("amount", F.least("added.end", "taken.end") - F.col("start")).where(
        F.col("added").isNotNull() & F.col("taken").isNotNull() & (F.col("amount") > LEAST_AMOUNT))
    cost, proceeds = F.col("amount") * F.col("added.price"), F.col("amount") * F.col("taken.price")
    return shared.select("currency", F.col("taken.id").alias("withdrawal_id"), F.col("added.id").alias("addition_id"),
                         F.col("taken.at").alias("withdrawn_at"), F.col("added.at").alias("added_at"), "amount", cost.alias("cost"),
                         proceeds.alias("proceeds"), (proceeds - cost).alias("gain"))


def open_lots(entries: DataFrame) -> DataFrame:
    """``currency, addition_id, added_at, amount, cost`` of the units added and not yet withdrawn."""
    taken = entries.where("not is_added").groupBy("currency").agg(F.max("entry.end").alias("_taken"))
    left = F.col("entry.end") - F.greatest("start", F.coalesce("_taken", F.lit(0.0)))
    lots = entries.where("is_added").join(taken, "currency", "left").withColumn("amount", left).where(F.col("amount") > LEAST_AMOUNT)
    return lots.select("currency", F.col("entry.id").alias("addition_id"), F.col("entry.at").alias("added_at"), "amount",
                       (F.col("amount") * F.col("entry.price")).alias("cost"))
