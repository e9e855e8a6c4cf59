"""As-of lookups and prices of the time on small tables built here."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from helpers import ts
from marketpulse.functions.asof import with_latest
from marketpulse.operators import comovement, lots, recovery, runs, valuation

START = ts("2025-02-01 00:00")
TICKS = "seq long, asset_id string, updated_at timestamp, price double"


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("rows_per_chunk", [7, 1_000_000])
def test_latest_event_by_comparison(spark, inclusive, rows_per_chunk):
    rnd = random.Random(4)
    keys = ["HOT"] * 8 + ["RARE", None]
    rows = [(i, rnd.choice(keys), START + dt.timedelta(minutes=rnd.randint(0, 300)) if i % 50 else None) for i in range(600)]
    events = [(rnd.choice(keys), START + dt.timedelta(minutes=rnd.randint(0, 300)), rnd.randint(0, 5)) for _ in range(200)]
    got = with_latest(spark.createDataFrame(rows, "id int, k string, at timestamp"), "at",
                      spark.createDataFrame(events + events[:20], "k string, seen timestamp, v int"), "seen", ["k"],
                      F.struct("v", "seen"), F.struct("v"), inclusive=inclusive, rows_per_chunk=rows_per_chunk)
    found = {r.id: r.latest and r.latest.v for r in got.collect()}
    assert len(found) == got.count() == len(rows)
    for i, key, at in rows:
        near = [(seen, -v) for k, seen, v in events if key and at and k == key and (seen < at or inclusive and seen == at)]
        assert found[i] == (-max(near)[1] if near else None)


def test_price_before_a_time(spark):
    ticks = spark.createDataFrame([(3, "A", START, 5.0), (2, "A", START, 4.0), (1, "A", START + dt.timedelta(hours=1), float("nan")),
                                   (4, "A", START + dt.timedelta(hours=2), 0.0), (5, "A", START + dt.timedelta(hours=3), 7.0)], TICKS)
    asked = spark.createDataFrame([(k, START + dt.timedelta(hours=h)) for k, h in [("A", -1), ("A", 0), ("A", 3), ("A", 4), ("B", 1)]],
                                  "asset_id string, at timestamp")
    got = {(r.asset_id, r.at.astimezone(dt.timezone.utc)): r.price for r in valuation.with_price(asked, ticks, 1).collect()}
    assert list(got[k, START + dt.timedelta(hours=h)] for k, h in [("A", -1), ("A", 0), ("A", 3), ("A", 4), ("B", 1)]) == [4.0, 4.0, 4.0, 7.0, None]


def test_profit_leaves_out_what_was_added(spark):
    hours = [(1, "A", START - dt.timedelta(hours=2), 10.0), (2, "A", START + dt.timedelta(hours=6), 20.0), (3, "A", START + dt.timedelta(hours=30), 15.0)]
    ledger = [(1, " a ", 2.0, START - dt.timedelta(hours=1)), (2, "A", 1.0, START + dt.timedelta(hours=12)), (3, "B", 5.0, START + dt.timedelta(hours=30)),
              (4, "A", None, START + dt.timedelta(hours=13))]
    got = valuation.daily_profit(spark.createDataFrame(ledger, "entry_id long, currency string, amount double, entered_at timestamp"),
                                 spark.createDataFrame(hours, TICKS), dt.date(2025, 2, 1), dt.date(2025, 2, 2), 1)
    assert sorted(tuple(r)[:1] + tuple(r)[2:] for r in got.collect()) == sorted([
        ("A", 3.0, 60.0, 20.0, 20.0, 20.0), ("A", 3.0, 45.0, 60.0, 0.0, -15.0), ("B", 5.0, None, None, None, None)])


@pytest.mark.parametrize("rows_per_chunk", [3, 1_000_000])
def test_fall_recovery_by_comparison(spark, rows_per_chunk):
    rnd = random.Random(8)
    prices, rows = {"A": 100.0, "B": 50.0}, []
    for seq in range(400):
        asset = rnd.choice("AAAB")
        prices[asset] = max(1.0, prices[asset] * rnd.uniform(0.8, 1.24 if seq < 300 else 1.1))
        rows.append((seq, asset, START + dt.timedelta(minutes=seq - 9 * (seq % 11 == 0)), prices[asset] if seq % 17 else None))
    ticks = spark.createDataFrame(rows, TICKS)
    got = recovery.fall_recovery(runs.run_bounds(runs.segment_runs(ticks), None), ticks, 10.0, rows_per_chunk).collect()
    assert len(got) > 20 and {r.recovered_at is None for r in got} == {True, False}
    for r in got:
        last = r.last_at.astimezone(dt.timezone.utc)
        own = [(t, p) for _, a, t, p in rows if a == r.asset_id and p is not None]
        back = min((t for t, p in own if t > last and p >= r.first_price), default=None)
        assert (r.recovered_at and r.recovered_at.astimezone(dt.timezone.utc)) == back
        assert r.low_price == min(p for t, p in own if t >= last and (back is None or t < back))


@pytest.mark.parametrize("rows_per_chunk", [3, 1_000_000])
def test_withdrawals_take_the_oldest_units(spark, rows_per_chunk):
    rnd = random.Random(5)
    ledger = [(i, rnd.choice(["a", " A", "B"]), float(rnd.randint(-6, 7)) if i % 9 else None, START + dt.timedelta(hours=rnd.randint(0, 90))) for i in range(120)]
    ticks = spark.createDataFrame([(i, "A", START + dt.timedelta(hours=i), 10.0 + i) for i in range(90)], TICKS)
    entries = lots.lined_up_entries(spark.createDataFrame(ledger, "entry_id long, currency string, amount double, entered_at timestamp"), ticks, rows_per_chunk)
    expected, left = {}, {}
    for key in "AB":
        own = sorted((t, i, int(x)) for i, k, x, t in ledger if k.strip().upper() == key and x)
        added = [i for _, i, x in own for _ in range(x)]
        taken = [i for _, i, x in own for _ in range(-x)]
        for pair in zip(taken, added):
            expected[pair] = expected.get(pair, 0) + 1
        for i in added[len(taken):]:
            left[i] = left.get(i, 0) + 1
    got = lots.realized_gains(entries, rows_per_chunk).collect()
    assert {(r.withdrawal_id, r.addition_id): r.amount for r in got} == expected and len(got) == len(expected)
    assert all((r.gain is None) == (r.currency == "B") for r in got)
    assert {r.addition_id: r.amount for r in lots.open_lots(entries).collect()} == left


def test_co_movers_in_blocks_of_any_size(spark):
    moves = spark.createDataFrame([(f"A{i}", [float((i * j * j) % 7) for j in range(1, 12)]) for i in range(1, 10) if i != 7], "asset_id string, moves array<double>")
    one, many = ([tuple(r)[:3] + (round(r.correlation, 9),) for r in comovement.co_movers(moves, 3, n).orderBy("asset_id", "rank").collect()] for n in (100, 2))
    assert {(a, r, c) for a, r, _, c in one} == {(a, r, c) for a, r, _, c in many} and len(one) == 24
