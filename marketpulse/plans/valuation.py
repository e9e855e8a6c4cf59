"""Jobs on prices of the time: reconciliation with the exchanges, profit by day and each holding's part of the risk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketpulse import session
from marketpulse.functions import times
from marketpulse.operators import comovement, lots, recovery, runs, valuation
from marketpulse.plans.portfolio import holdings
from marketpulse.plans.runs import DEFAULT_AS_OF, segmented_ticks
from marketpulse.sources import sinks, tables


def reconcile_prices(spark: SparkSession, data_dir: str, max_age_seconds: float = 3600) -> DataFrame:
    """Compare every stored tick with the newest exchange quote of its time, to find prices that no exchange bears out."""
    return valuation.reconciled_prices(tables.ticks(spark, data_dir), tables.quotes(spark, data_dir), tables.exchanges(spark, data_dir),
                                       max_age_seconds)


def portfolio_profit(spark: SparkSession, data_dir: str, first_day: str = "2025-02-01", last_day: str = "2025-03-02") -> DataFrame:
    """What each holding gained or lost per UTC day, apart from what was added or withdrawn, at the prices of the time."""
    return valuation.daily_profit(tables.ledger(spark, data_dir), tables.ticks(spark, data_dir), dt.date.fromisoformat(first_day),
                                  dt.date.fromisoformat(last_day))


def portfolio_risk(spark: SparkSession, data_dir: str, as_of: str | None = None, days: int = 30) -> DataFrame:
    """How much each holding swings by the hour, and its share of the whole portfolio's ups and downs."""
    return valuation.risk_shares(holdings(spark, data_dir), tables.ticks(spark, data_dir), times.utc_literal(as_of or DEFAULT_AS_OF), days)


def realized_gains(spark: SparkSession, data_dir: str, open_lots_dir: str | None = None) -> DataFrame:
    """What each withdrawal earned, matched to the oldest units added, as a tax return needs it.

    Units not yet withdrawn are written with their cost to ``open_lots_dir``, by default a new folder under the checkpoint root.
    """
    entries = lots.lined_up_entries(tables.ledger(spark, data_dir), tables.ticks(spark, data_dir)).checkpoint()
    sinks.write_table(lots.open_lots(entries), open_lots_dir or session.fresh_dir(spark, "open_lots"))
    return lots.realized_gains(entries)


def fall_recovery(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """For every fall of more than ``threshold`` percent in the stored history, how deep it went on and when the price was back."""
    bounds = runs.run_bounds(segmented_ticks(spark, data_dir), None)
    return recovery.fall_recovery(bounds, tables.ticks(spark, data_dir), threshold)


def co_movers(spark: SparkSession, data_dir: str, as_of: str | None = None, days: int = 30, k: int = 5) -> DataFrame:
    """For every asset the ``k`` others whose hourly price moves follow its own most closely: holding both spreads little risk."""
    return comovement.co_movers(comovement.hourly_moves(tables.ticks(spark, data_dir), times.utc_literal(as_of or DEFAULT_AS_OF), days), k)
