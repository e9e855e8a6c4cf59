"""Streams that stop between any two of their writes and start again give what one batch over everything gives."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from helpers import arrive, assert_same_rows, split_by_seq, stage, ts
from marketpulse.functions import times
from marketpulse.operators import alarms as AL
from marketpulse.operators import feed_checks, runs
from marketpulse.plans import portfolio
from marketpulse.sources import feed, sinks, tables
from marketpulse.streaming import alarm_closing, ingest, known_feed, live_portfolio
from marketpulse.streaming.common import parquet_stream

WRITES = ["write_batch_once", "write_named_version", "append_table"]


class Stopped(Exception):
    pass


def run_with_stop(monkeypatch, start, writes_before_stop: int) -> bool:
    """Run ``start`` until it has written so often, then stop it; whether it was stopped."""
    left = [writes_before_stop]

    def counted(write):
        def call(*args, **kwargs):
            left[0] -= 1
            if left[0] < 0:
                raise Stopped
            return write(*args, **kwargs)
        return call

    with monkeypatch.context() as m:
        for name in WRITES:
            m.setattr(sinks, name, counted(getattr(sinks, name)))
        try:
            start()
        except Exception:
            assert left[0] < 0
        return left[0] < 0


def pair_message(seq: int, base: str, minute: int, quote: str = "USDT", **prices: float):
    """A pair message made up for these tests."""
    at = f"2025-02-01T00:{minute:02d}:00"
    value = {"base_asset": base, "quote_asset": quote, "updated_at": at} | {f"{e}_price": p for e, p in prices.items()}
    return seq, feed.MATRIX_TOPIC, (base + quote).encode(), json.dumps(value), ts(at.replace("T", " "))


def message_table(spark, rows):
    return spark.createDataFrame(rows, "seq long, topic string, msg_key binary, payload string, published_at timestamp")


@pytest.mark.parametrize("writes", range(5, 10))
def test_alarms_fire_once(spark, scratch, monkeypatch, writes):
    msgs = message_table(spark, [pair_message(1, "A", 1, X=5.0), pair_message(2, "A", 2, X=11.0), pair_message(3, "A", 2, X=99.0),
                                 pair_message(4, "A", 3, X=12.0, Y=30.0), pair_message(5, "B", 3, "EUR", X=12.0), pair_message(6, "A", 4, Y=31.0),
                                 (7, feed.MATRIX_TOPIC, None, "{cut", ts("2025-02-01 00:09"))])
    made = ts("2025-01-01 00:00")
    alarms = [(1, "A", " x ", 10.0, False, made), (2, "A", "X", 10.0, None, made), (3, "A", "Y", 1.0, True, made), (4, "A", "Y", 30.5, False, made),
              (5, "A", "Y", None, False, made), (6, "B", "X", 1.0, False, made)]
    spark.createDataFrame(alarms, alarm_closing.ALARM_SCHEMA).coalesce(1).write.parquet(f"{scratch}/alarms")
    stage(split_by_seq(msgs, 2), f"{scratch}/staged")
    dirs = {n: f"{scratch}/{n}" for n in ("fired", "alerts", "alarm_table", "history", "quarantine", "checkpoint")}
    arrive(spark, f"{scratch}/staged", f"{scratch}/in", [0, 1])

    def start():
        alarm_closing.start_alarm_closing(spark, dirs, f"{scratch}/alarms", source=f"{scratch}/in", max_files_per_trigger=1)

    run_with_stop(monkeypatch, start, writes)
    start()
    fired = spark.read.schema(alarm_closing.FIRED_SCHEMA).parquet(dirs["fired"])
    assert sorted((r.alarm_id, r.seq, r.market, r.price) for r in fired.collect()) == [(1, 2, "X", 11.0), (2, 2, "X", 11.0), (4, 6, "Y", 31.0)]
    sent = spark.read.parquet(dirs["alerts"]).select("alarm_id", "seq").collect()
    assert sorted(map(tuple, sent)) == [(1, 2), (2, 2), (4, 6)]
    assert {r.alarm_id for r in sinks.read_current(spark, dirs["alarm_table"]).where("completed").collect()} == {1, 2, 3, 4}
    assert spark.read.parquet(dirs["history"]).count() == 5 and spark.read.parquet(dirs["quarantine"]).count() == 1


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_fired_alarms_equal_completed_ones(spark, data_root, which):
    d = f"{data_root}/{which}"
    matches = AL.match_alarms(feed.stored_matrix(tables.messages(spark, d)), tables.alarms(spark, d))
    got = alarm_closing.fire_alarms_once(spark, d)
    assert_same_rows(got.toPandas(), AL.first_matches(matches).toPandas())


@pytest.mark.parametrize("writes", range(1, 6))
def test_known_feed(spark, data_root, scratch, monkeypatch, writes):
    d = f"{data_root}/sf0.001"
    msgs = tables.messages(spark, d)
    known = msgs.select(feed.decode_ticks(msgs).where("valid").agg(F.min("asset_id")).scalar().alias("a")).limit(1).select(F.col("a").alias("asset_id"))
    known = known.union(known_feed.first_polled(tables.snapshots(spark, d)))
    stage(split_by_seq(msgs, 2), f"{scratch}/staged")
    arrive(spark, f"{scratch}/staged", f"{scratch}/in", [0, 1])
    dirs = {n: f"{scratch}/{n}" for n in known_feed.FOLDERS}

    def start():
        known_feed.start_known_feed(spark, parquet_stream(spark, f"{scratch}/in", 1), known, dirs)

    run_with_stop(monkeypatch, start, writes)
    start()
    check_known_feed(spark, msgs, known, dirs)


def check_known_feed(spark, msgs, known, dirs):
    taken = feed_checks.message_outcomes(msgs).join(known.distinct().withColumn("k", F.lit(True)), "asset_id", "left")
    outcome = F.when(~F.col("valid"), "invalid").when(F.col("k").isNull(), "unknown").otherwise(F.col("outcome"))
    ticks = feed.decode_ticks(msgs).where("valid").join(known.distinct(), "asset_id")
    expected = taken.select("seq", outcome.alias("outcome")).join(runs.segment_runs(ticks).select("seq", "group_id"), "seq", "left")
    got = sinks.read_or_empty(spark, dirs["outcomes"], known_feed.OUTCOME_SCHEMA)
    assert_same_rows(got.select("seq", "outcome", "group_id").toPandas(), expected.toPandas())
    stored = sinks.read_or_empty(spark, dirs["ticks"], known_feed.NUMBERED_TICK_SCHEMA).select("seq", "group_id")
    is_tick = F.col("topic") == feed.TICK_TOPIC
    assert_same_rows(stored.toPandas(), got.where(is_tick & (F.col("outcome") == "stored")).select("seq", "group_id").toPandas())
    pairs = sinks.read_or_empty(spark, dirs["pairs"], ingest.MATRIX_SCHEMA)
    assert pairs.count() == got.where(~is_tick & (F.col("outcome") == "stored")).count()
    refused = sinks.read_or_empty(spark, dirs["refused"], ingest.QUARANTINE_SCHEMA)
    assert refused.count() == got.where(F.col("outcome").isin("invalid", "unknown")).count()


def test_known_feed_from_another_source(spark, scratch):
    """Ticks made up from a stream of numbers: the price rises and falls, every tenth message is for an unknown asset."""
    numbers = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 40).option("startTimestamp", 1_738_368_000_000)
               .option("advanceMillisPerBatch", 60_000).load())

    def messages(rows):
        n = F.col("value")
        payload = F.to_json(F.struct(F.when(n % 10 == 0, "NEW").otherwise("A").alias("asset_id"), (n % 7 + 1).cast("double").alias("price"),
                                     F.substring(times.canonical_text(F.timestamp_seconds(1_738_368_000 + n)), 1, 19).alias("updated_at")))
        return rows.select(n.alias("seq"), F.lit(feed.TICK_TOPIC).alias("topic"), F.lit(b"A").alias("msg_key"), payload.alias("payload"),
                           F.timestamp_seconds(1_738_368_000 + n).alias("published_at"))

    dirs = {n: f"{scratch}/{n}" for n in known_feed.FOLDERS}
    known = spark.createDataFrame([("A",)], "asset_id string")
    for _ in range(2):
        known_feed.start_known_feed(spark, messages(numbers), known, dirs)
    count = spark.read.parquet(dirs["outcomes"]).count()
    assert count >= 80
    check_known_feed(spark, messages(spark.range(count).withColumnRenamed("id", "value")), known, dirs)


@pytest.mark.parametrize("writes", [0, 1])
def test_live_portfolio(spark, data_root, scratch, monkeypatch, writes):
    d = f"{data_root}/sf0.001"
    ledger, msgs = tables.ledger(spark, d), tables.messages(spark, d)
    stage(split_by_seq(ledger.withColumn("seq", F.col("entry_id")), 3), f"{scratch}/entries")
    stage(split_by_seq(msgs, 2), f"{scratch}/messages")

    def entries():
        live_portfolio.start_balances(spark, f"{scratch}/balances", f"{scratch}/c1", parquet_stream(spark, f"{scratch}/in", 1))

    def quotes():
        live_portfolio.start_quotes(spark, f"{scratch}/quotes", f"{scratch}/c2", parquet_stream(spark, f"{scratch}/feed", 1))

    for part, job, folder, staged in [(0, entries, "in", "entries"), (0, quotes, "feed", "messages"), (1, entries, "in", "entries"),
                                      (2, entries, "in", "entries"), (1, quotes, "feed", "messages")]:
        arrive(spark, f"{scratch}/{staged}", f"{scratch}/{folder}", [part])
        run_with_stop(monkeypatch, job, writes)
        job()
    (ledger.where("entry_id <= 5").withColumn("seq", F.col("entry_id")).coalesce(1).write.mode("append").parquet(f"{scratch}/in"))
    entries()  # delivered again
    got = live_portfolio.current_portfolio(spark, f"{scratch}/balances", f"{scratch}/quotes", tables.exchanges(spark, d))
    expected = portfolio.upsert_holdings(spark, d).join(portfolio.value_holdings(spark, d).drop("amount", "label"), "currency")
    assert_same_rows(got.drop("quoted_at").toPandas(), expected.toPandas())


def test_ingestion_reads_only_the_days_of_a_batch(spark, scratch):
    """A file that can't be read lies in the folder of another day."""
    write = ingest.matrix_batch_writer(f"{scratch}/history", f"{scratch}/quarantine")
    first = message_table(spark, [pair_message(1, "A", 1, X=5.0), pair_message(2, "A", 1, X=6.0), (3, feed.MATRIX_TOPIC, None, None, ts("2025-02-01 00:01"))])
    write(first, 0)
    for table in ("history", "quarantine"):
        spark.createDataFrame([("not a table",)], "value string").coalesce(1).write.text(f"{scratch}/{table}/day=2025-01-07")
    write(first.union(message_table(spark, [pair_message(4, "A", 2, X=7.0)])), 1)
    day = F.col("day") == "2025-02-01"
    assert spark.read.schema(ingest.MATRIX_SCHEMA).parquet(f"{scratch}/history").where(day).count() == 2
    assert spark.read.schema(ingest.QUARANTINE_SCHEMA).parquet(f"{scratch}/quarantine").where(day).count() == 1
