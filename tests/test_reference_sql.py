"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duck
from marketpulse.plans import (alarms, alarms_sql, assets, assets_sql, feed_checks, feed_sql, history, history_sql,
                               markets, markets_sql, portfolio, portfolio_sql, run_history, runs, runs_sql, valuation, valuation_sql)
from marketpulse.streaming import ingest

CASES = [
    ("scan_quotes", markets.scan_quotes, markets_sql.SCAN_QUOTES_SQL, False),
    ("exchange_prices", markets.exchange_prices, markets_sql.EXCHANGE_PRICES_SQL, False),
    ("exchange_coverage", markets.exchange_coverage, markets_sql.EXCHANGE_COVERAGE_SQL, False),
    ("best_exchange", markets.best_exchange, markets_sql.BEST_EXCHANGE_SQL, False),
    ("cross_exchange_spread", markets.cross_exchange_spread, markets_sql.CROSS_EXCHANGE_SPREAD_SQL, False),
    ("quotes_of_asset", markets.quotes_of_asset, markets_sql.QUOTES_OF_ASSET_SQL, False),
    ("quotes_by_base", markets.quotes_by_base, markets_sql.QUOTES_BY_BASE_SQL, False),
    ("quotes_by_quote", markets.quotes_by_quote, markets_sql.QUOTES_BY_QUOTE_SQL, False),
    ("quotes_by_pair", markets.quotes_by_pair, markets_sql.QUOTES_BY_PAIR_SQL, False),
    ("top_volume", assets.top_volume, assets_sql.TOP_VOLUME_SQL, True),
    ("bottom_volume", assets.bottom_volume, assets_sql.BOTTOM_VOLUME_SQL, True),
    ("top_change_1h", assets.top_change_1h, assets_sql.TOP_CHANGE_1H_SQL, True),
    ("bottom_change_1h", assets.bottom_change_1h, assets_sql.BOTTOM_CHANGE_1H_SQL, True),
    ("leaderboard_report", assets.leaderboard_report, assets_sql.LEADERBOARD_REPORT_SQL, False),
    ("leaderboard_history", assets.leaderboard_history, assets_sql.LEADERBOARD_HISTORY_SQL, False),
    ("scan_assets", assets.scan_assets, assets_sql.SCAN_ASSETS_SQL, False),
    ("normalize_timestamps", assets.normalize_timestamps, assets_sql.NORMALIZE_TIMESTAMPS_SQL, False),
    ("changed_snapshots", assets.changed_snapshots, assets_sql.CHANGED_SNAPSHOTS_SQL, False),
    ("backfill_ticks", assets.backfill_ticks, assets_sql.BACKFILL_TICKS_SQL, False),
    ("snapshot_quality_report", assets.snapshot_quality_report, assets_sql.SNAPSHOT_QUALITY_REPORT_SQL, False),
    ("dedupe_tick_history", history.dedupe_tick_history, history_sql.DEDUPE_TICK_HISTORY_SQL, False),
    ("scan_tick_range", history.scan_tick_range, history_sql.SCAN_TICK_RANGE_SQL, False),
    ("distinct_assets", history.distinct_assets, history_sql.DISTINCT_ASSETS_SQL, False),
    ("hourly_candles", history.hourly_candles, history_sql.HOURLY_CANDLES_SQL, False),
    ("tick_quality_report", history.tick_quality_report, history_sql.TICK_QUALITY_REPORT_SQL, False),
    ("upsert_holdings", portfolio.upsert_holdings, portfolio_sql.UPSERT_HOLDINGS_SQL, False),
    ("holding_balance_history", portfolio.holding_balance_history, portfolio_sql.HOLDING_BALANCE_HISTORY_SQL, False),
    ("value_ticks", portfolio.value_ticks, portfolio_sql.VALUE_TICKS_SQL, False),
    ("minute_max_value", portfolio.minute_max_value, portfolio_sql.MINUTE_MAX_VALUE_SQL, False),
    ("portfolio_series", portfolio.portfolio_series, portfolio_sql.PORTFOLIO_SERIES_SQL, True),
    ("value_holdings", portfolio.value_holdings, portfolio_sql.VALUE_HOLDINGS_SQL, False),
    ("largest_holding", portfolio.largest_holding, portfolio_sql.LARGEST_HOLDING_SQL, False),
    ("allocation_share", portfolio.allocation_share, portfolio_sql.ALLOCATION_SHARE_SQL, False),
    ("watchlist", portfolio.watchlist, portfolio_sql.WATCHLIST_SQL, False),
    ("triangular_arbitrage", markets.triangular_arbitrage, markets_sql.TRIANGULAR_ARBITRAGE_SQL, False),
    ("reconcile_prices", valuation.reconcile_prices, valuation_sql.RECONCILE_PRICES_SQL, False),
    ("portfolio_profit", valuation.portfolio_profit, valuation_sql.PORTFOLIO_PROFIT_SQL, False),
    ("portfolio_risk", valuation.portfolio_risk, valuation_sql.PORTFOLIO_RISK_SQL, False),
    ("realized_gains", valuation.realized_gains, valuation_sql.REALIZED_GAINS_SQL, False),
    ("fall_recovery", valuation.fall_recovery, valuation_sql.FALL_RECOVERY_SQL, False),
    ("co_movers", valuation.co_movers, valuation_sql.CO_MOVERS_SQL, False),
    ("match_alarms", alarms.match_alarms, alarms_sql.MATCH_ALARMS_SQL, False),
    ("complete_alarms", alarms.complete_alarms, alarms_sql.COMPLETE_ALARMS_SQL, False),
    ("feed_quarantine_report", feed_checks.feed_quarantine_report, feed_sql.FEED_QUARANTINE_REPORT_SQL, False),
    ("known_assets_only", feed_checks.known_assets_only, feed_sql.KNOWN_ASSETS_ONLY_SQL, False),
    ("ingest_tick_messages", ingest.ingest_tick_messages, feed_sql.INGEST_TICK_MESSAGES_SQL, False),
    ("stream_alarms", ingest.stream_alarms, alarms_sql.MATCH_ALARMS_SQL, False),
    ("price_series", runs.price_series, runs_sql.PRICE_SERIES_SQL, True),
    ("run_history_store", run_history.run_history_store, runs_sql.SEGMENTED_TICKS_SQL, False),
    ("stream_run_history", run_history.stream_run_history, runs_sql.SEGMENTED_TICKS_SQL, False),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, which, name, job, sql, ordered):
    d = f"{data_root}/{which}"
    got = job(spark, d).toPandas()
    expected = duck(d).execute(sql).df()
    assert_same_rows(got, expected, ordered=ordered)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_conversion_rates_match_reference_sql(spark, data_root, which):
    """Routes of equal rates may differ, so only their form is checked."""
    d = f"{data_root}/{which}"
    got = markets.conversion_rates(spark, d).toPandas()
    assert all(len(set(route)) == len(route) == n + 1 for route, n in zip(got["route"], got["n_steps"], strict=True) if route is not None)
    assert_same_rows(got.drop(columns="route"), duck(d).execute(markets_sql.CONVERSION_RATES_SQL).df())
