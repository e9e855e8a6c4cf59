"""Portfolio jobs: holdings from the ledger, valuation, value series, allocation and the watchlist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpulse import session
from marketpulse.operators import markets as M
from marketpulse.operators import portfolio as PF
from marketpulse.operators import runs
from marketpulse.plans.runs import DEFAULT_AS_OF
from marketpulse.functions import times
from marketpulse.sources import feed, sinks, tables

HOLDING_COLUMNS = ["currency", "amount", "n_entries", "last_entered_at"]


def holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current holdings folded from the ledger (not written)."""
    return PF.fold_ledger(tables.ledger(spark, data_dir))


def upsert_holdings(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Fold the ledger into one balance per currency and publish it as the holdings table's new version."""
    target = target or session.fresh_dir(spark, "holdings")
    sinks.write_version(holdings(spark, data_dir), target)
    return sinks.read_current(spark, target).select(*HOLDING_COLUMNS)


def holding_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each holding's running balance after every ledger entry."""
    return PF.balance_history(tables.ledger(spark, data_dir))


def value_ticks(spark: SparkSession, data_dir: str, as_of: str | None = None, hours: float = 24) -> DataFrame:
    """Every priced tick of a held asset in the window, valued at the current balance."""
    cut = times.utc_literal(as_of or DEFAULT_AS_OF)
    t = runs.in_window(tables.ticks(spark, data_dir), cut, hours)
    return PF.value_ticks(t, holdings(spark, data_dir))


def minute_max_value(spark: SparkSession, data_dir: str, as_of: str | None = None, hours: float = 24) -> DataFrame:
    """Each held asset's highest position value per minute of the window."""
    return PF.minute_max_value(value_ticks(spark, data_dir, as_of, hours))


def portfolio_series(spark: SparkSession, data_dir: str, as_of: str | None = None, hours: float = 24) -> DataFrame:
    """Portfolio value per minute of the window, with how many assets ticked in it."""
    return PF.portfolio_series(minute_max_value(spark, data_dir, as_of, hours))


def _valued(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = M.latest_rows(feed.stored_matrix(tables.messages(spark, data_dir)), "USDT")
    return PF.value_holdings(holdings(spark, data_dir), latest, M.listed_ids(tables.exchanges(spark, data_dir)))


def value_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each holding valued at the best listed exchange price of its newest USDT pair row."""
    return _valued(spark, data_dir)


def largest_holding(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most valuable holding and its position in currency order."""
    return PF.largest_holding(_valued(spark, data_dir))


def allocation_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each positively valued holding's share of the portfolio."""
    return PF.allocation_share(_valued(spark, data_dir))


def watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets to watch from the ledger, each from the time it was first held."""
    return PF.watchlist(tables.ledger(spark, data_dir), tables.snapshots(spark, data_dir))
