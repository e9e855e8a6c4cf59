"""The incremental run-history store: increments must number ticks exactly as one pass over the log does."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from helpers import arrive, assert_same_rows, segment_brute_force, stage, ts
from marketpulse.operators import runs
from marketpulse.plans import run_history as RH
from marketpulse.plans import runs as plans
from marketpulse.sources import sinks

TICK_SCHEMA = "seq long, asset_id string, name string, price double, updated_at timestamp"

# Two assets with reversals, equal prices, re-sent times with another price, a tick dated a day
# back, a zero price and null prices; one asset (CCC) appears only in a later increment.
ROWS = [
    (1, "AAA", "A", 100.0, "2024-01-01 10:00"),
    (2, "BBB", "B", 5.0, "2024-01-01 10:00"),
    (3, "AAA", "A", 110.0, "2024-01-01 10:01"),
    (4, "BBB", "B", 4.0, "2024-01-01 10:01"),
    (5, "AAA", "A", 110.0, "2024-01-01 10:02"),
    (6, "AAA", "A", 90.0, "2024-01-01 10:03"),
    (7, "BBB", "B", None, "2024-01-01 10:02"),
    # Only late ticks of AAA and BBB between the first two cuts.
    (8, "AAA", "A", 500.0, "2024-01-01 10:03"),
    (9, "BBB", "B", 1.0, "2023-12-31 10:01"),
    (10, "AAA", "A", 80.0, "2024-01-01 10:04"),
    (11, "AAA", "A", 85.0, "2024-01-01 10:05"),
    (12, "CCC", "C", 0.0, "2024-01-01 10:05"),
    (13, "CCC", "C", 2.0, "2024-01-01 10:06"),
    (14, "BBB", "B", 4.0, "2024-01-01 10:03"),
    (15, "BBB", "B", 6.0, "2024-01-01 10:04"),
    (16, "AAA", "A", 70.0, "2024-01-01 10:04"),
    (17, "AAA", "A", None, "2024-01-01 10:09"),
]


def tick_frame(spark, rows):
    return spark.createDataFrame([(s, a, n, p, ts(t)) for s, a, n, p, t in rows], TICK_SCHEMA)


def write_log(spark, folder, rows):
    tick_frame(spark, rows).coalesce(1).write.parquet(f"{folder}/tick_log.parquet")
    return folder


def brute(rows):
    return segment_brute_force([(s, a, ts(t), p) for s, a, _, p, t in rows])


def stored(spark, store):
    return RH.read_run_history(spark, store).select("seq", "group_id", "is_late").toPandas()


def assert_matches(got, expected):
    assert sorted(got["seq"]) == sorted(expected)
    bad = [r for r in got.itertuples(index=False) if expected[r.seq] != (r.group_id, bool(r.is_late))]
    assert not bad


@pytest.mark.parametrize("rows_per_chunk", [1_000_000, 2])
def test_increments_match_one_pass(spark, scratch, rows_per_chunk):
    store = f"{scratch}/store"
    for i, cut in enumerate([7, 9, 13, 17]):
        data = write_log(spark, f"{scratch}/log{i}", ROWS[:cut])
        assert RH.update_run_history(spark, data, store, rows_per_chunk) == i + 1
    assert_matches(stored(spark, store), brute(ROWS))


def test_state_continues_direction_and_price(spark, scratch):
    store = f"{scratch}/store"
    RH.update_run_history(spark, write_log(spark, f"{scratch}/a", ROWS[:6]), store)
    state = {r["asset_id"]: r for r in spark.read.parquet(RH.increments(spark, store)[-1]["state_dir"]).collect()}
    # AAA: 100, 110, 110 rising (run 1), then 90 opens run 2 (down), the greatest time is 10:03.
    assert state["AAA"]["group_id"] == 2 and state["AAA"]["last_price"] == 90.0
    assert state["AAA"]["last_at"] == ts("2024-01-01 10:03").replace(tzinfo=None)
    assert state["BBB"]["group_id"] == 2 and state["BBB"]["last_price"] == 4.0


def test_no_new_ticks_adds_no_increment(spark, scratch):
    store = f"{scratch}/store"
    data = write_log(spark, f"{scratch}/a", ROWS)
    assert RH.update_run_history(spark, data, store) == 1
    assert RH.update_run_history(spark, data, store) == 1
    assert len(stored(spark, store)) == len(brute(ROWS))


def test_unfinished_increment_is_ignored_and_redone(spark, scratch):
    store = f"{scratch}/store"
    RH.update_run_history(spark, write_log(spark, f"{scratch}/a", ROWS[:9]), store)
    # A run that died after writing its ticks but before its log row: the folder is never read.
    orphan = (runs.segment_runs(tick_frame(spark, ROWS[9:]))
              .withColumn("day", F.to_date("updated_at")).withColumn("inc", F.lit("000000002-abandoned")))
    orphan.write.mode("append").partitionBy("day", "inc").parquet(f"{store}/ticks")
    assert RH.update_run_history(spark, write_log(spark, f"{scratch}/b", ROWS), store) == 2
    assert_matches(stored(spark, store), brute(ROWS))


def test_window_reads_only_its_days(spark, scratch):
    store = f"{scratch}/store"
    RH.update_run_history(spark, write_log(spark, f"{scratch}/a", ROWS), store)
    cut = F.lit("2024-01-01T10:05:00Z").cast("timestamp")
    df = RH.window_ticks(spark, store, cut, 1)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*day", plan)
    # [09:05, 10:05): the null-price tick 7 is not stored and ticks at 10:05 fall outside.
    assert sorted(r["seq"] for r in df.collect()) == [1, 2, 3, 4, 5, 6, 8, 10, 14, 15, 16]


def test_store_reports_equal_full_renumbering(spark, sf001, scratch):
    store = f"{scratch}/store"
    for name in ["threshold_moves_24h", "threshold_moves_1h", "biggest_rise", "biggest_drop", "biggest_swing",
                 "movers_report"]:
        fn = getattr(plans, name)
        assert_same_rows(fn(spark, sf001, store=store).toPandas(), fn(spark, sf001).toPandas(), ordered=True)
    assert len(RH.increments(spark, store)) == 1


def test_registered_store_equals_segment_runs(spark, odd):
    got = RH.run_history_store(spark, odd).toPandas()
    expected = runs.segment_runs(spark.read.parquet(f"{odd}/tick_log.parquet")).toPandas()
    assert_same_rows(got, expected)


def test_stream_across_restart_matches_one_pass(spark, scratch):
    staged, watched, store, ckpt = (f"{scratch}/{n}" for n in ("staged", "in", "store", "checkpoint"))
    stage([tick_frame(spark, ROWS[:7]), tick_frame(spark, ROWS[7:13]), tick_frame(spark, ROWS[13:])], staged)
    arrive(spark, staged, watched, [0, 1])
    RH.start_run_history_stream(spark, store, ckpt, source=watched, max_files_per_trigger=1, rows_per_chunk=2)
    assert len(RH.increments(spark, store)) == 2
    # Stop, then restart on the same checkpoint after the last file arrives.
    arrive(spark, staged, watched, [2])
    RH.start_run_history_stream(spark, store, ckpt, source=watched, max_files_per_trigger=1, rows_per_chunk=2)
    assert [r["batch_id"] for r in RH.increments(spark, store)] == [0, 1, 2]
    assert_matches(stored(spark, store), brute(ROWS))


def test_replayed_micro_batch_adds_nothing(spark, scratch):
    store = f"{scratch}/store"
    write = RH.run_history_batch_writer(store)
    write(tick_frame(spark, ROWS[:9]), 0)
    write(tick_frame(spark, ROWS[:9]), 0)
    write(tick_frame(spark, ROWS[9:]), 1)
    assert len(RH.increments(spark, store)) == 2
    assert_matches(stored(spark, store), brute(ROWS))


def test_registered_stream_equals_segment_runs(spark, odd):
    got = RH.stream_run_history(spark, odd).toPandas()
    expected = runs.segment_runs(spark.read.parquet(f"{odd}/tick_log.parquet")).toPandas()
    assert_same_rows(got, expected)


def test_folded_log_gives_the_same_increments(spark, scratch, monkeypatch):
    monkeypatch.setattr(RH, "FOLD_EVERY", 2)
    store = f"{scratch}/store"
    for i, cut in enumerate([5, 9, 13, 17, 17]):
        RH.update_run_history(spark, write_log(spark, f"{scratch}/log{i}", ROWS[:cut]), store)
    folds = [v for v in sinks.version_names(spark, f"{store}/log") if v.endswith(RH.FOLD_SUFFIX)]
    assert len(folds) == 2
    assert [r["increment"] for r in RH.increments(spark, store)] == [1, 2, 3, 4]
    assert [r["through_seq"] for r in RH.increments(spark, store)] == [5, 9, 13, 17]
    assert_matches(stored(spark, store), brute(ROWS))
