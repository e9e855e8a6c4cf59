"""Feed decoding, asset feed operators, history laws, and streams that must equal their batch forms."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import arrive, assert_same_rows, split_by_seq, stage, ts
from marketpulse.functions import times
from marketpulse.operators import assets as A
from marketpulse.operators import history as H
from marketpulse.operators import runs
from marketpulse.plans import assets as asset_plans
from marketpulse.plans import history as history_plans
from marketpulse.sources import feed
from marketpulse.streaming import ingest, stateful

MSG_SCHEMA = "seq long, topic string, msg_key binary, payload string, published_at timestamp"

# Made-up feed messages for the test, one per validity rule.
TICK_PAYLOADS = [
    (1, '{"asset_id": "AAA", "name": "A", "price": 1.5, "updated_at": "2024-01-01T10:00:00"}', True),
    (2, '{"asset_id": "AAA", "name": 7, "price": "2.5", "updated_at": "2024-01-01T10:00:01.123456"}', True),
    (3, '{"asset_id": "AAA", "price": "abc", "updated_at": "2024-01-01T10:00:02"}', False),
    (4, '{"asset_id": "AAA", "updated_at": "2024-01-01T10:00:03"}', False),
    (5, '{"asset_id": "AAA", "price": 1, "updated_at": "N/A"}', False),
    (6, '{"asset_id": "AAA", "price": 1, "updated_at": "2024-01-01T10:00:03.1234567"}', False),
    (7, '{"asset_id": "AAA", "price": 1, "upda', False),
    (8, None, False),
    (9, '[1, 2]', False),
    (10, '{"asset_id": "", "price": 1, "updated_at": "2024-01-01T10:00:04"}', False),
    (11, '{"asset_id": 5, "price": 1, "updated_at": "2024-01-01T10:00:04"}', False),
    (12, '{"asset_id": "AAA", "name": "A", "price": 9.0, "updated_at": "2024-01-01T10:00:00"}', True),
    (13, '{"asset_id": "AAA", "price": 0, "updated_at": "2024-02-30T10:00:00"}', False),
    (14, '{"asset_id": "BBB", "price": 0, "updated_at": "2024-01-01T10:00:00", "extra": [1]}', True),
]
PAIR_PAYLOADS = [
    (21, '{"base_asset": "AAA", "quote_asset": "USDT", "updated_at": "2024-01-01T10:00:00", '
         '"X_price": 100.5, "Y_price": 0.0, "Z_price": "7", "note": 1}', True),
    (22, '{"base_asset": null, "quote_asset": "USDT", "updated_at": "2024-01-01T10:00:00", "X_price": 1}', False),
    (23, '{"base_asset": "AAA", "quote_asset": "USDT", "X_price": 1}', False),
    (24, '{"base_asset": "AAA", "quote_asset": "USDT", "updated_at": "2024-01-01T10:00:00", "X_price": 3}', True),
]


def messages(spark):
    rows = [(s, "asset_data", b"AAA", p, ts("2024-01-01 10:00")) for s, p, _ in TICK_PAYLOADS]
    rows += [(s, "market_data", b"AAAUSDT", p, ts("2024-01-01 10:00")) for s, p, _ in PAIR_PAYLOADS]
    return spark.createDataFrame(rows, MSG_SCHEMA)


def test_tick_validity(spark):
    got = {r["seq"]: r for r in feed.decode_ticks(messages(spark)).collect()}
    assert {s: got[s]["valid"] for s, _, _ in TICK_PAYLOADS} == {s: v for s, _, v in TICK_PAYLOADS}
    assert got[2]["price"] == 2.5 and got[2]["name"] is None
    stored = {r["seq"] for r in feed.stored_ticks(messages(spark)).collect()}
    assert stored == {1, 2, 14}


def test_pair_validity_and_prices(spark):
    got = {r["seq"]: r for r in feed.decode_matrix(messages(spark)).collect()}
    assert {s: got[s]["valid"] for s, _, _ in PAIR_PAYLOADS} == {s: v for s, _, v in PAIR_PAYLOADS}
    assert got[21]["prices"] == {"X": 100.5, "Y": 0.0}
    assert [r["seq"] for r in feed.stored_matrix(messages(spark)).collect()] == [21]


def test_ingest_stream_restart_and_replay(spark, sf001, scratch):
    msgs = spark.read.parquet(f"{sf001}/feed_messages.parquet")
    staged, watched = f"{scratch}/staged", f"{scratch}/in"
    stage(split_by_seq(msgs, 3), staged)
    hist, quar, ckpt = f"{scratch}/history", f"{scratch}/quarantine", f"{scratch}/ckpt"
    arrive(spark, staged, watched, [0])
    ingest.start_tick_ingest(spark, hist, quar, ckpt, source=watched, max_files_per_trigger=1)
    arrive(spark, staged, watched, [1, 2])
    ingest.start_tick_ingest(spark, hist, quar, ckpt, source=watched, max_files_per_trigger=1)
    # A second job over the same tables with a fresh checkpoint replays everything and must add nothing.
    ingest.start_tick_ingest(spark, hist, quar, f"{scratch}/ckpt2", source=watched)
    got = spark.read.parquet(hist).select(*feed.TICK_COLUMNS)
    assert_same_rows(got.toPandas(), feed.stored_ticks(msgs).toPandas())
    bad = {r["seq"] for r in feed.decode_ticks(msgs).where(~F.col("valid")).collect()}
    q = spark.read.parquet(quar).select("seq").toPandas()["seq"]
    assert set(q) == bad and len(q) == len(bad)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_tick_runs_stream_equals_dedupe_plus_numbering(spark, sf001, odd, scratch, which):
    msgs = spark.read.parquet(f"{sf001 if which == 'sf' else odd}/feed_messages.parquet")
    staged, watched = f"{scratch}/staged", f"{scratch}/in"
    stage(split_by_seq(msgs, 3), staged)
    names = ("history", "quarantine", "store", "ckpt")
    hist, quar, store, ckpt = (f"{scratch}/{n}" for n in names)
    arrive(spark, staged, watched, [0])
    ingest.start_tick_run_ingest(spark, hist, quar, store, ckpt, source=watched, max_files_per_trigger=1)
    arrive(spark, staged, watched, [1, 2])
    ingest.start_tick_run_ingest(spark, hist, quar, store, ckpt, source=watched, max_files_per_trigger=1)
    got = ingest.numbered_history(spark, hist, store)
    valid = feed.decode_ticks(msgs).where(F.col("valid")).select(*feed.TICK_COLUMNS)
    numbered = runs.segment_runs(valid).select("seq", "group_id", "is_late")
    expected = feed.stored_ticks(msgs).join(numbered, "seq", "left")
    assert_same_rows(got.toPandas(), expected.select(*got.columns).toPandas())


def test_registered_tick_runs_stream(spark, odd):
    msgs = spark.read.parquet(f"{odd}/feed_messages.parquet")
    got = ingest.tick_stream_dedupe(spark, odd)
    valid = feed.decode_ticks(msgs).where(F.col("valid")).select(*feed.TICK_COLUMNS)
    expected = feed.stored_ticks(msgs).join(runs.segment_runs(valid).select("seq", "group_id", "is_late"), "seq")
    assert_same_rows(got.toPandas(), expected.select(*got.columns).toPandas())


def test_alarm_stream_equals_batch_and_never_repeats(spark, sf001, scratch):
    msgs = spark.read.parquet(f"{sf001}/feed_messages.parquet")
    staged, watched = f"{scratch}/staged", f"{scratch}/in"
    stage(split_by_seq(msgs, 3), staged)
    names = ["history", "quarantine", "ckpt", "alerts", "topic"]
    d = {n: f"{scratch}/{n}" for n in names}
    alarms_path = f"{sf001}/price_alarms.parquet"
    for ids in ([0], [1, 2]):
        arrive(spark, staged, watched, ids)
        ingest.start_matrix_ingest(spark, d["history"], d["quarantine"], d["ckpt"], source=watched,
                                   max_files_per_trigger=1, alarms_path=alarms_path, alerts=d["alerts"],
                                   alert_topic=d["topic"])
    from marketpulse.operators import alarms as AL
    expected = AL.match_alarms(feed.stored_matrix(msgs), spark.read.parquet(alarms_path))
    got = spark.read.parquet(d["alerts"]).drop("day")  # the log's folders are days
    assert_same_rows(got.toPandas(), expected.toPandas())
    topic = spark.read.parquet(d["topic"]).toPandas()
    assert len(topic) == len(got.toPandas()) and topic[["alarm_id", "seq"]].duplicated().sum() == 0


def snapshot_table(spark, rows):
    """Polled records made up for these tests: ``poll_id, minutes after the first poll, updated_at, price`` of asset A."""
    made = [(poll, ts("2025-02-01 00:00") + dt.timedelta(minutes=m), "A", "a", price, 0.5, 2.0, text) for poll, m, text, price in rows]
    return spark.createDataFrame(made, "poll_id long, polled_at timestamp, asset_id string, name string, price double, "
                                       "change_1h double, change_24h double, updated_at string")


@pytest.mark.parametrize("batches", [[(1, 4)], [(1, 1), (2, 3), (4, 4)]])
def test_ticks_compare_the_update_time_as_sent(spark, scratch, batches):
    t = "2025-02-01T00:00:00"
    rows = [(1, 5, t, 1.0), (1, 5, t + ".0", 9.0), (1, 5, t, None), (2, 0, t + ".0", 2.0), (2, 0, "N/A", 3.0), (3, 34, t, 4.0), (4, 36, t + ".00", 5.0)]
    snaps = snapshot_table(spark, rows)
    for first, last in batches:
        snaps.where(F.col("poll_id").between(first, last)).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stateful.start_tick_producer(spark, f"{scratch}/topic", f"{scratch}/checkpoint", "", source=f"{scratch}/in", all_assets=True)
    got = sorted((r.poll_id, r.lag_hours, r.price) for r in spark.read.parquet(f"{scratch}/topic").collect())
    # the first poll ran at minute 5, though a later one bears an earlier time, so its half hour ends at minute 35
    passed = [(1, 1.0), (1, 9.0), (3, 4.0), (4, 5.0)]
    assert got == sorted((poll, lag, price + more) for poll, price in passed for lag, more in [(0, 0.0), (1, 0.5), (24, 2.0)]
                         if (poll, lag) != (4, 1))


def test_asset_change_stream_equals_batch(spark, sf001, scratch):
    snaps = spark.read.parquet(f"{sf001}/asset_snapshots.parquet")
    staged, watched = f"{scratch}/staged", f"{scratch}/in"
    cuts = snaps.approxQuantile("poll_id", [0.3, 0.6], 0.0)
    parts = [snaps.where(F.col("poll_id") <= cuts[0]),
             snaps.where((F.col("poll_id") > cuts[0]) & (F.col("poll_id") <= cuts[1])),
             snaps.where(F.col("poll_id") > cuts[1])]
    stage(parts, staged)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    for ids in ([0], [1, 2]):
        arrive(spark, staged, watched, ids)
        stateful.start_asset_changes(spark, out, ckpt, source=watched, max_files_per_trigger=1)
    got = spark.read.parquet(out).select("poll_id", "asset_id", "name", "price", "updated_at")
    assert_same_rows(got.toPandas(), A.changed_snapshots(snaps).toPandas())


def test_matrix_change_stream_equals_rule(spark, sf001, scratch):
    quotes = spark.read.parquet(f"{sf001}/quote_polls.parquet")
    polls = sorted(r["poll_id"] for r in quotes.select("poll_id").distinct().collect())
    half = polls[len(polls) // 2]
    stage([quotes.where(F.col("poll_id") <= half), quotes.where(F.col("poll_id") > half)], f"{scratch}/staged")
    d = {n: f"{scratch}/{n}" for n in ("out", "state", "ckpt")}
    ex = f"{sf001}/exchange_list.parquet"
    for ids in ([0], [1]):
        arrive(spark, f"{scratch}/staged", f"{scratch}/in", ids)
        stateful.start_matrix_changes(spark, d["out"], d["state"], d["ckpt"], source=f"{scratch}/in",
                                      exchanges_path=ex, max_files_per_trigger=1)
    from marketpulse.operators import markets as M
    matrix = M.price_matrix(quotes, spark.read.parquet(ex)).select("poll_id", "base_asset", "quote_asset",
                                                                   "updated_at", "prices")
    expected = A.changed_rows(matrix, ["base_asset", "quote_asset"], ["poll_id"], "updated_at")
    got = spark.read.parquet(d["out"]).drop("batch")
    key = ["poll_id", "base_asset", "quote_asset"]
    assert sorted(tuple(r) for r in got.select(*key).collect()) == sorted(tuple(r) for r in expected.select(*key).collect())


def test_backfill_rule(spark):
    snaps = spark.createDataFrame([
        (1, ts("2024-01-01 10:00"), "AAA", "A", 100.0, None, 2.0, -5.0, None, "active", None, "2024-01-01T10:00:00"),
        (1, ts("2024-01-01 10:00"), "BBB", "B", 10.0, None, None, 1.0, None, "active", None, "junk"),
        (1, ts("2024-01-01 10:00"), "CCC", "C", 10.0, None, None, 1.0, None, "active", None, "2024-01-01T09:00:00"),
    ], "poll_id long, polled_at timestamp, asset_id string, name string, price double, volume_24h double, "
       "change_1h double, change_24h double, change_7d double, status string, created_at string, updated_at string")
    got = {(r["asset_id"], r["lag_hours"]): r["price"] for r in A.backfill_ticks(A.scan_assets(snaps)).collect()}
    assert got == {("AAA", 0): 100.0, ("AAA", 1): 102.0, ("AAA", 24): 95.0, ("CCC", 0): 10.0, ("CCC", 24): 11.0}
    pct = {(r["asset_id"], r["lag_hours"]): r["price"] for r in A.backfill_ticks(A.scan_assets(snaps), "percent")
           .collect()}
    assert pct[("AAA", 1)] == pytest.approx(100.0 / 1.02)


def test_time_text_rules(spark):
    df = spark.createDataFrame([("2024-01-01T10:00:00",), ("2024-01-01T10:00:00.12",), ("2024-01-01T10:00:00.120",),
                                ("junk",), ("2024-02-30T00:00:00",), ("2024-01-01T10:00:00.1234567",),
                                ("2024-01-01 10:00:00",), ("1738368000",), ("",)], "t string")
    got = {r["t"]: r for r in df.select("t", times.parse_iso_utc("t").alias("ts"),
                                        times.canonical_text(times.parse_iso_utc("t")).alias("c")).collect()}
    assert got["2024-01-01T10:00:00.12"]["ts"] == got["2024-01-01T10:00:00.120"]["ts"]
    assert got["2024-01-01T10:00:00.12"]["c"] == "2024-01-01T10:00:00.120000"
    assert [k for k, r in got.items() if r["ts"] is None] == [
        "junk", "2024-02-30T00:00:00", "2024-01-01T10:00:00.1234567", "2024-01-01 10:00:00", "1738368000", ""]


def test_timezone_independent_buckets(spark):
    df = spark.createDataFrame([(ts("2024-01-01 23:59:30"),)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        r = df.select(times.utc_date("t").alias("d"), times.hh_mm_label("t").alias("l"),
                      times.canonical_text("t").alias("c")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (str(r["d"]), r["l"], r["c"]) == ("2024-01-01", "23:59", "2024-01-01T23:59:30.000000")


def test_dedupe_is_idempotent(spark, odd, scratch):
    once = spark.createDataFrame(history_plans.dedupe_tick_history(spark, odd, f"{scratch}/h").toPandas())
    twice = H.dedupe_ticks(once.select(*H.TICK_VIEW)).toPandas()
    assert (twice["n_copies"] == 1).all()
    assert_same_rows(twice.drop(columns=["n_copies"]), once.drop("n_copies").toPandas())


def test_candle_laws(spark, odd):
    c = history_plans.hourly_candles(spark, odd).toPandas()
    assert ((c["low"] <= c["open"]) & (c["open"] <= c["high"]) & (c["low"] <= c["close"])
            & (c["close"] <= c["high"])).all()


def test_approximations_within_bounds(spark, sf001):
    ticks = spark.read.parquet(f"{sf001}/tick_log.parquet")
    est = H.approx_active_assets(ticks)
    exact = ticks.groupBy(times.utc_hour("updated_at").alias("hour")).agg(F.countDistinct("asset_id").alias("x"))
    for r in est.join(exact, "hour").collect():
        assert abs(r["n_assets"] - r["x"]) <= max(1 if r["x"] < 20 else 0, 0.05 * r["x"])
    q = H.approx_price_quantiles(ticks).toPandas()
    prices = ticks.where(F.col("price").isNotNull()).withColumn("day", times.utc_date("updated_at")).toPandas()
    for (asset, day), g in prices.groupby(["asset_id", "day"]):
        row = q[(q["asset_id"] == asset) & (q["day"] == day)].iloc[0]
        s = sorted(g["price"])
        n = len(s)
        assert row["n"] == n
        for col, p in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            target = max(1, -(-int(p * n * 1e9) // int(1e9)))
            ranks = [i + 1 for i, v in enumerate(s) if v == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_tick_quality_laws(spark, odd):
    rep = history_plans.tick_quality_report(spark, odd).toPandas()
    assert rep["n_rows"].sum() == spark.read.parquet(f"{odd}/tick_log.parquet").count()
    assert (rep["n_resent"] <= rep["n_rows"]).all()


def test_snapshot_quality_law(spark, odd):
    rep = asset_plans.snapshot_quality_report(spark, odd).toPandas()
    assert (rep["n_rows"] - rep["n_repeats"] >= rep["n_assets"]).all()
    assert rep.sort_values("poll_id")["n_missing"].iloc[0] == 0


def test_leaderboard_history_matches_per_poll(spark, odd):
    hist = asset_plans.leaderboard_history(spark, odd)
    polls = [r["poll_id"] for r in hist.select("poll_id").distinct().limit(3).collect()]
    for p in polls:
        one = asset_plans.leaderboard_report(spark, odd, poll_id=p).select("board", "rank", "asset_id", "value")
        assert_same_rows(hist.where(F.col("poll_id") == p).select("board", "rank", "asset_id", "value").toPandas(),
                         one.toPandas())


def test_chunked_and_plain_change_feeds_agree(spark, odd):
    snaps = spark.read.parquet(f"{odd}/asset_snapshots.parquet")
    plain = A.changed_snapshots(snaps).toPandas()
    chunked = A.changed_snapshots(snaps, rows_per_chunk=2).toPandas()
    assert_same_rows(chunked, plain)
    q_plain = A.snapshot_quality(snaps).toPandas()
    q_chunked = A.snapshot_quality(snaps, rows_per_chunk=2).toPandas()
    assert_same_rows(q_chunked, q_plain)
