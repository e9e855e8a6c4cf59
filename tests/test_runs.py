"""Run numbering, run bounds and the movers reports."""

from __future__ import annotations

import pandas as pd
import pytest

from helpers import arrive, assert_same_rows, duck, segment_brute_force, split_by_seq, stage, ts
from marketpulse.functions import times
from marketpulse.operators import runs
from marketpulse.plans import runs as plans
from marketpulse.plans import runs_sql
from marketpulse.streaming import stateful

TICK_SCHEMA = "seq long, asset_id string, name string, price double, updated_at timestamp"

# One asset over one morning: rising run, equal price, reversal, a re-sent time and a late tick.
WORKED = [
    (1, "AAA", "A", 100.0, "2024-01-01 10:00"),
    (2, "AAA", "A", 110.0, "2024-01-01 10:01"),
    (3, "AAA", "A", 110.0, "2024-01-01 10:02"),
    (4, "AAA", "A", 130.0, "2024-01-01 10:03"),
    (5, "AAA", "A", 120.0, "2024-01-01 10:04"),
    (6, "AAA", "A", 90.0, "2024-01-01 10:05"),
    (7, "AAA", "A", 999.0, "2024-01-01 10:05"),
    (8, "AAA", "A", 95.0, "2024-01-01 10:06"),
    (9, "AAA", "A", 100.0, "2024-01-01 09:06"),
    (10, "AAA", "A", 96.0, "2024-01-01 10:07"),
    (11, "AAA", "A", None, "2024-01-01 10:08"),
]
EXPECTED_GROUPS = [1, 1, 1, 1, 2, 2, 2, 3, 3, 3]
EXPECTED_LATE = [False, False, False, False, False, False, True, False, True, False]


def worked_ticks(spark):
    return spark.createDataFrame([(s, a, n, p, ts(t)) for s, a, n, p, t in WORKED], TICK_SCHEMA)


@pytest.mark.parametrize("rows_per_chunk", [1_000_000, 3, 1])
def test_worked_case_any_chunking(spark, rows_per_chunk):
    got = runs.segment_runs(worked_ticks(spark), rows_per_chunk).orderBy("seq").toPandas()
    assert list(got["seq"]) == list(range(1, 11))
    assert list(got["group_id"]) == EXPECTED_GROUPS
    assert list(got["is_late"]) == EXPECTED_LATE


def test_worked_run_bounds(spark):
    seg = runs.segment_runs(worked_ticks(spark))
    b = runs.run_bounds(seg, times.utc_literal("2024-01-01 11:00:00"), 24).orderBy("group_id").toPandas()
    assert list(b["first_price"]) == [100.0, 120.0, 100.0]
    assert list(b["last_price"]) == [130.0, 90.0, 96.0]
    assert [round(x, 9) for x in b["change_pct"]] == [30.0, -25.0, -4.0]
    assert list(b["n_ticks"]) == [4, 3, 3]
    bounds = runs.run_bounds(seg, times.utc_literal("2024-01-01 11:00:00"))
    assert runs.biggest_run(bounds, "rise").first()["group_id"] == 1
    assert runs.biggest_run(bounds, "drop").first()["group_id"] == 2
    swing = runs.biggest_run(bounds, "swing").first()
    assert swing["group_id"] == 1 and swing["abs_change_pct"] == pytest.approx(30.0)


def test_window_bounds_are_half_open(spark):
    rows = [(1, "A", None, 100.0, ts("2024-01-01 00:00")), (2, "A", None, 50.0, ts("2024-01-02 00:00"))]
    seg = runs.segment_runs(spark.createDataFrame(rows, TICK_SCHEMA))
    b = runs.run_bounds(seg, times.utc_literal("2024-01-02 00:00:00"), 24).toPandas()
    assert list(b["first_at"].dt.strftime("%H:%M")) == ["00:00"] and list(b["n_ticks"]) == [1]


def test_zero_first_price_gives_null_change(spark):
    rows = [(1, "Z", None, 0.0, ts("2024-01-01 10:00")), (2, "Z", None, 5.0, ts("2024-01-01 10:01"))]
    seg = runs.segment_runs(spark.createDataFrame(rows, TICK_SCHEMA))
    b = runs.run_bounds(seg, times.utc_literal("2024-01-02 00:00:00")).first()
    assert b["change_pct"] is None
    assert runs.threshold_moves(runs.run_bounds(seg, times.utc_literal("2024-01-02 00:00:00"))).count() == 0


def test_threshold_is_strict(spark):
    # The first fall reverses the initial rising direction, so each falling run opens at 100.
    rows = [(1, "T", None, 101.0, ts("2024-01-01 09:59")), (2, "T", None, 100.0, ts("2024-01-01 10:00")),
            (3, "T", None, 90.0, ts("2024-01-01 10:01")),
            (4, "U", None, 101.0, ts("2024-01-01 09:59")), (5, "U", None, 100.0, ts("2024-01-01 10:00")),
            (6, "U", None, 89.0, ts("2024-01-01 10:01"))]
    seg = runs.segment_runs(spark.createDataFrame(rows, TICK_SCHEMA))
    b = runs.run_bounds(seg, times.utc_literal("2024-01-02 00:00:00"))
    assert [r["asset_id"] for r in runs.threshold_moves(b).collect()] == ["U"]
    assert runs.threshold_moves(b, direction="up").count() == 0


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("rows_per_chunk", [1_000_000, 257])
def test_matches_brute_force(spark, sf001, odd, which, rows_per_chunk):
    d = sf001 if which == "sf" else odd
    ticks = spark.read.parquet(f"{d}/tick_log.parquet")
    pdf = ticks.select("seq", "asset_id", "updated_at", "price").toPandas()
    expected = segment_brute_force(list(pdf.itertuples(index=False, name=None)))
    got = runs.segment_runs(ticks, rows_per_chunk).select("seq", "group_id", "is_late").toPandas()
    assert len(got) == len(expected)
    bad = [r for r in got.itertuples(index=False) if expected[r.seq] != (r.group_id, r.is_late)]
    assert not bad[:5]


def test_laws_on_odd_rows(spark, odd):
    seg = runs.segment_runs(spark.read.parquet(f"{odd}/tick_log.parquet")).toPandas().sort_values("seq")
    for _, g in seg.groupby("asset_id"):
        steps = g["group_id"].diff().dropna()
        assert g["group_id"].iloc[0] == 1 and steps.isin([0, 1]).all()
        on = g[~g["is_late"]]
        for _, run in on.groupby("group_id"):
            d = run["price"].diff().dropna()
            assert (d >= 0).all() or (d <= 0).all()


def test_stream_takes_files_in_any_order_but_no_late_ones(spark, scratch):
    rows = [(s, a, ts(t), p) for s, a, _, p, t in WORKED]
    schema = "seq long, asset_id string, updated_at timestamp, price double"
    half, watched = len(rows) // 2, f"{scratch}/in"
    for part in (rows[half:], rows[:half]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(watched)
    stateful.start_segment_stream(spark, f"{scratch}/out", f"{scratch}/checkpoint", source=watched)
    got = spark.read.parquet(f"{scratch}/out").drop("batch")
    assert_same_rows(got.toPandas(), runs.segment_runs(spark.createDataFrame(rows, schema)).toPandas())
    spark.createDataFrame(rows[:1], schema).coalesce(1).write.mode("append").parquet(watched)
    with pytest.raises(Exception, match="had been numbered"):
        stateful.start_segment_stream(spark, f"{scratch}/out", f"{scratch}/checkpoint", source=watched)


def test_stream_equals_batch_across_restart(spark, sf001, scratch):
    ticks = spark.read.parquet(f"{sf001}/tick_log.parquet")
    staged, watched = f"{scratch}/staged", f"{scratch}/in"
    stage(split_by_seq(ticks, 4), staged)
    out, ckpt = f"{scratch}/out", f"{scratch}/checkpoint"
    arrive(spark, staged, watched, [0, 1])
    stateful.start_segment_stream(spark, out, ckpt, source=watched, max_files_per_trigger=1)
    # Stop, then restart on the same checkpoint after two more files arrive.
    arrive(spark, staged, watched, [2, 3])
    stateful.start_segment_stream(spark, out, ckpt, source=watched, max_files_per_trigger=1)
    got = spark.read.parquet(out).select("seq", "asset_id", "updated_at", "price", "group_id", "is_late")
    assert_same_rows(got.toPandas(), runs.segment_runs(ticks).toPandas())


def test_stream_byte_cap_splits_batches(spark, sf001, scratch):
    ticks = spark.read.parquet(f"{sf001}/tick_log.parquet")
    staged, watched = f"{scratch}/staged", f"{scratch}/in"
    stage(split_by_seq(ticks, 3), staged)
    arrive(spark, staged, watched, [0, 1, 2])
    out, ckpt = f"{scratch}/out", f"{scratch}/checkpoint"
    # A one-byte cap still takes one whole file per micro-batch.
    q = stateful.start_segment_stream(spark, out, ckpt, source=watched, max_bytes_per_trigger=1)
    assert sum(1 for p in q.recentProgress if p["numInputRows"] > 0) == 3
    got = spark.read.parquet(out).select("seq", "asset_id", "updated_at", "price", "group_id", "is_late")
    assert_same_rows(got.toPandas(), runs.segment_runs(ticks).toPandas())


@pytest.mark.parametrize("name,sql", [
    ("segment_runs", runs_sql.SEGMENTED_TICKS_SQL),
    ("run_bounds", runs_sql.RUN_BOUNDS_SQL),
    ("threshold_moves_24h", runs_sql.THRESHOLD_MOVES_24H_SQL),
    ("threshold_moves_1h", runs_sql.THRESHOLD_MOVES_1H_SQL),
    ("biggest_rise", runs_sql.BIGGEST_RISE_SQL),
    ("biggest_drop", runs_sql.BIGGEST_DROP_SQL),
    ("biggest_swing", runs_sql.BIGGEST_SWING_SQL),
])
def test_against_reference_sql(spark, sf001, name, sql):
    fn = {"segment_runs": plans.segmented_ticks}.get(name) or getattr(plans, name)
    got = fn(spark, sf001).toPandas()
    assert_same_rows(got, duck(sf001).execute(sql).df(), ordered=name.startswith("threshold"))


def test_movers_report_has_five_sections(spark, sf001):
    rep = plans.movers_report(spark, sf001).toPandas()
    assert list(rep["section"]) == ["drop_1h", "drop_24h", "biggest_rise", "biggest_drop", "biggest_swing"]
    assert (rep["found"] == rep["asset_id"].notna()).all()
    top = plans.threshold_moves_24h(spark, sf001).first()
    row = rep[rep["section"] == "drop_24h"].iloc[0]
    assert row["asset_id"] == top["asset_id"] and row["group_id"] == top["group_id"]
