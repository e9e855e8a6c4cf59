"""Plan shape: batch jobs stay JVM-side, range filters reach the scan, the matrix shuffles once."""

from __future__ import annotations

import pytest

from marketpulse.plans import alarms, assets, history, markets, portfolio, runs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [runs.run_bounds, runs.movers_report, markets.price_matrix, markets.best_exchange,
              markets.pair_rate, assets.leaderboard_history, assets.changed_snapshots, history.hourly_candles,
              history.tick_quality_report, portfolio.portfolio_series, portfolio.value_holdings, alarms.match_alarms]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_or_cartesian(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, node


def test_range_filter_reaches_scan(spark, sf001):
    text = plan_text(history.scan_tick_range(spark, sf001))
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThanOrEqual(updated_at" in text


def test_price_matrix_shuffles_quotes_once(spark, sf001):
    text = plan_text(markets.price_matrix(spark, sf001))
    # The listed-exchange subquery gathers to a single partition; only the quotes are hash-shuffled.
    assert text.count("Exchange hashpartitioning") == 1


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(portfolio.value_ticks(spark, sf001))
    assert "ReadSchema: struct<seq:bigint,asset_id:string,price:double,updated_at:timestamp>" in text


def test_compaction_clusters_days_with_one_shuffle(spark, sf001):
    from marketpulse.operators import history as H
    from marketpulse.sources import tables

    deduped = H.dedupe_ticks(tables.ticks(spark, sf001), day_buckets=64)
    text = plan_text(deduped)
    assert text.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in text
    # Tasks hold contiguous stretches of days, so a day-partitioned write makes at most
    # one file per day plus one per task boundary, not one per task and day.
    days_per_task = [n for n in deduped.rdd.mapPartitions(lambda rows: [len({r["day"] for r in rows})]).collect()
                     if n]
    n_days = deduped.select("day").distinct().count()
    assert sum(days_per_task) <= n_days + len(days_per_task) - 1


def test_cluster_by_day_gives_contiguous_days(spark, sf001):
    from marketpulse.functions import times
    from marketpulse.sources import sinks, tables

    ticks = tables.ticks(spark, sf001).withColumn("day", times.utc_date("updated_at"))
    clustered = sinks.cluster_by_day(ticks.repartition(8, "asset_id"), ["asset_id", "seq"], buckets=16)
    assert plan_text(clustered).count("Exchange rangepartitioning") == 1
    assert clustered.columns == ticks.columns and clustered.count() == ticks.count()
    # Keep the four range partitions apart (adaptive execution would merge them at this size).
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spans = [s for s in clustered.rdd.mapPartitions(
            lambda rows: [sorted({r["day"] for r in rows})]).collect() if s]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(spans) > 1
    # Stretches may share an edge day but never interleave.
    for a, b in zip(spans, spans[1:]):
        assert a[-1] <= b[0]
