"""Price matrix, venues, rates, valuation and alarms on small hand-built tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import ts
from marketpulse.functions import times
from marketpulse.operators import alarms as AL
from marketpulse.operators import markets as M
from marketpulse.operators import portfolio as PF

QUOTE_SCHEMA = ("poll_id long, polled_at timestamp, exchange_id string, symbol string, base_asset string, "
                "quote_asset string, price_unconverted double, price double, change_24h double, spread double, "
                "volume_24h double, status string, created_at timestamp, updated_at timestamp")


def quotes(spark, rows):
    full = [(1, ts("2024-01-01 10:05"), e, f"{b}-{q}", b, q, p, p, None, None, None, "recent", None, ts(t))
            for e, b, q, p, t in rows]
    return spark.createDataFrame(full, QUOTE_SCHEMA)


# W quotes but is not listed; Z is listed but never quotes; BBB has two quotes on X; one row repeats exactly.
QUOTES = [("X", "AAA", "USDT", 100.0, "2024-01-01 10:00"), ("Y", "AAA", "USDT", 125.0, "2024-01-01 10:01"),
          ("W", "AAA", "USDT", 500.0, "2024-01-01 10:02"), ("X", "BBB", "USDT", 4.0, "2024-01-01 10:00"),
          ("X", "BBB", "USDT", 6.0, "2024-01-01 10:01"), ("Y", "BBB", "USDT", 10.0, "2024-01-01 10:01"),
          ("Y", "AAA", "EUR", 200.0, "2024-01-01 10:00"), ("Y", "AAA", "EUR", 200.0, "2024-01-01 10:00")]


@pytest.fixture()
def exchanges(spark):
    return spark.createDataFrame([("Z", "Zed"), ("X", "Ex"), ("Y", "Why")], "exchange_id string, display_name string")


@pytest.fixture()
def matrix(spark, exchanges):
    return M.price_matrix(quotes(spark, QUOTES), exchanges)


def by_pair(df):
    return {(r["base_asset"], r["quote_asset"]): r for r in df.collect()}


def test_price_matrix(matrix):
    m = by_pair(matrix)
    assert m[("AAA", "USDT")]["prices"] == {"X": 100.0, "Y": 125.0, "Z": 0.0}
    assert m[("AAA", "USDT")]["updated_at"].strftime("%H:%M") == "10:02"
    assert m[("BBB", "USDT")]["prices"] == {"X": 10.0, "Y": 10.0, "Z": 0.0}
    assert m[("AAA", "EUR")]["prices"] == {"X": 0.0, "Y": 200.0, "Z": 0.0}
    assert m[("AAA", "EUR")]["n_quotes"] == 1


def test_best_exchange_and_spread(matrix):
    best = by_pair(M.best_exchange(matrix))
    assert (best[("AAA", "USDT")]["best_exchange"], best[("AAA", "USDT")]["best_price"]) == ("Y", 125.0)
    assert best[("BBB", "USDT")]["best_exchange"] == "X"
    spread = by_pair(M.cross_exchange_spread(matrix))
    assert set(spread) == {("AAA", "USDT"), ("BBB", "USDT")}
    assert spread[("AAA", "USDT")]["spread_pct"] == pytest.approx(25.0)
    assert (spread[("BBB", "USDT")]["low_exchange"], spread[("BBB", "USDT")]["high_exchange"]) == ("X", "X")


def test_price_columns_spread_the_map(matrix):
    # W is not listed, so it has no entry in the map and reads as 0 like any missing exchange.
    cols = by_pair(M.price_columns(matrix, ["X", "Y", "W"]))
    assert M.price_columns(matrix, ["X", "Y", "W"]).columns == [
        "poll_id", "base_asset", "quote_asset", "updated_at", "X_price", "Y_price", "W_price"]
    assert (cols[("AAA", "USDT")]["X_price"], cols[("AAA", "USDT")]["Y_price"]) == (100.0, 125.0)
    assert cols[("AAA", "USDT")]["W_price"] == 0.0
    assert cols[("AAA", "EUR")]["X_price"] == 0.0


def test_no_positive_price_gives_empty_venue(spark, exchanges):
    m = M.price_matrix(quotes(spark, [("X", "CCC", "USDT", 0.0, "2024-01-01 10:00")]), exchanges)
    row = M.best_exchange(m).first()
    assert (row["best_exchange"], row["best_price"]) == ("", 0.0)


def test_pair_rate_inverts_reverse_pair(spark, matrix):
    req = spark.createDataFrame([("USDT", "AAA"), ("AAA", "USDT"), ("AAA", "BBB"), ("USDT", "AAA")],
                                "base string, quote string")
    got = by_pair(M.pair_rate(matrix, req))
    assert set(got) == {("USDT", "AAA"), ("AAA", "USDT")}
    inv = got[("USDT", "AAA")]
    assert inv["inverted"] and inv["prices"] == {"X": 0.01, "Y": 0.008, "Z": 0.0}
    assert not got[("AAA", "USDT")]["inverted"]


def test_invert_law(matrix):
    for r in M.invert_prices(matrix).join(matrix, ["poll_id", "base_asset", "quote_asset"]).collect():
        for k, p in r["prices"].items():
            if p > 0:
                assert p * r["inverse_prices"][k] == pytest.approx(1.0)
            else:
                assert r["inverse_prices"][k] == 0.0


def test_usd_quoted(matrix):
    assert {r["quote_asset"] for r in M.usd_quoted(matrix).collect()} == {"USDT"}


STORED = "seq long, base_asset string, quote_asset string, updated_at timestamp, prices map<string,double>"


def stored_rows(spark):
    return spark.createDataFrame([
        (1, "AAA", "USDT", ts("2024-01-01 10:00"), {"X": 100.0, "Y": 125.0, "W": 500.0}),
        (2, "BBB", "USDT", ts("2024-01-01 10:01"), {"X": 10.0, "Y": 10.0}),
        (3, "AAA", "EUR", ts("2024-01-01 10:00"), {"Y": 200.0}),
        (4, "BBB", "USDT", ts("2023-12-31 10:01"), {"X": 99.0}),
    ], STORED)


def test_latest_rows_and_valuation(spark, exchanges):
    latest = M.latest_rows(stored_rows(spark))
    assert {r["base_asset"]: r["seq"] for r in latest.collect()} == {"AAA": 1, "BBB": 2}
    holdings = spark.createDataFrame([("AAA", 2.0), ("BBB", 5.0), ("CCC", 1.0)], "currency string, amount double")
    valued = PF.value_holdings(holdings, latest, M.listed_ids(exchanges))
    v = {r["currency"]: (r["label"], r["value"]) for r in valued.collect()}
    assert v == {"AAA": ("AAA/Y", 250.0), "BBB": ("BBB/X", 50.0), "CCC": ("CCC/", 0.0)}
    top = PF.largest_holding(valued).first()
    assert (top["label"], top["position"], top["value"]) == ("AAA/Y", 0, 250.0)
    shares = {r["currency"]: (r["share_pct"], r["is_largest"]) for r in PF.allocation_share(valued).collect()}
    assert shares == {"AAA": (83.3, True), "BBB": (16.7, False)}


def test_largest_holding_when_nothing_is_positive(spark, exchanges):
    empty = spark.createDataFrame([], STORED)
    holdings = spark.createDataFrame([("AAA", -2.0)], "currency string, amount double")
    valued = PF.value_holdings(holdings, M.latest_rows(empty), M.listed_ids(exchanges))
    row = PF.largest_holding(valued).first()
    assert (row["label"], row["position"], row["value"]) == ("", 0, 0.0)
    assert PF.allocation_share(valued).count() == 0


def test_portfolio_minutes(spark):
    holdings = spark.createDataFrame([("AAA", 2.0), ("BBB", 5.0)], "currency string, amount double")
    ticks = spark.createDataFrame([
        (1, "AAA", None, 100.0, ts("2024-01-01 10:00:05")), (2, "AAA", None, 103.0, ts("2024-01-01 10:00:40")),
        (3, "AAA", None, 101.0, ts("2024-01-01 10:01:10")), (4, "BBB", None, 10.0, ts("2024-01-01 10:00:20")),
        (5, "CCC", None, 1.0, ts("2024-01-01 10:00:20")), (6, "AAA", None, None, ts("2024-01-01 10:00:50")),
    ], "seq long, asset_id string, name string, price double, updated_at timestamp")
    series = PF.portfolio_series(PF.minute_max_value(PF.value_ticks(ticks, holdings))).collect()
    assert [(r["minute"].strftime("%H:%M"), r["total_value"], r["n_assets"]) for r in series] == [
        ("10:00", 256.0, 2), ("10:01", 202.0, 1)]


def test_negative_balance_takes_lowest_price(spark):
    holdings = spark.createDataFrame([("AAA", -1.0)], "currency string, amount double")
    ticks = spark.createDataFrame([(1, "AAA", None, 100.0, ts("2024-01-01 10:00:05")),
                                   (2, "AAA", None, 90.0, ts("2024-01-01 10:00:06"))],
                                  "seq long, asset_id string, name string, price double, updated_at timestamp")
    assert PF.minute_max_value(PF.value_ticks(ticks, holdings)).first()["max_value"] == -90.0


LEDGER = "entry_id long, currency string, amount double, entered_at timestamp"


def test_ledger_fold_and_history(spark):
    ledger = spark.createDataFrame([
        (1, "AAA", 2.0, ts("2024-01-01 09:00")), (2, " aaa ", -3.0, ts("2024-01-01 10:00")),
        (3, "BBB", 1.0, ts("2024-01-01 10:00")), (4, "BBB", None, ts("2024-01-01 11:00")),
        (5, "ccc\t", None, ts("2024-01-01 12:00")),
    ], LEDGER)
    folded = {r["currency"]: (r["amount"], r["n_entries"]) for r in PF.fold_ledger(ledger).collect()}
    assert folded == {"AAA": (-1.0, 2), "BBB": (1.0, 2), "CCC": (0.0, 1)}
    for chunk in (1_000_000, 1):
        hist = {r["entry_id"]: r["balance"] for r in PF.balance_history(ledger, chunk).collect()}
        assert hist == {1: 2.0, 2: -1.0, 3: 1.0, 4: 1.0, 5: 0.0}


ALARMS = "alarm_id long, asset_id string, market string, target_price double, completed boolean, created_at timestamp"


def alarm_table(spark):
    t = ts("2024-01-01 00:00")
    return spark.createDataFrame([
        (1, "AAA", "Y", 120.0, False, t), (2, "AAA", "X", 100.0, None, t), (3, "AAA", "Q", 1.0, False, t),
        (4, "AAA", " y ", 120.0, False, t), (5, "AAA", "Y", 1.0, True, t), (6, "AAA", "Y", None, False, t),
    ], ALARMS)


def test_match_and_complete_alarms(spark):
    alarms = alarm_table(spark)
    matches = AL.match_alarms(stored_rows(spark), alarms)
    assert sorted((r["alarm_id"], r["seq"], r["price"]) for r in matches.collect()) == [(1, 1, 125.0), (4, 1, 125.0)]
    done = {r["alarm_id"]: (r["fired_seq"], r["completed"]) for r in AL.complete_alarms(alarms, matches).collect()}
    assert done == {1: (1, True), 2: (None, False), 3: (None, False), 4: (1, True), 5: (None, True),
                    6: (None, False)}
    lists = {r["asset_id"]: r for r in AL.alarm_lists(alarms).collect()}
    assert lists["AAA"]["n_open"] == 5
    assert [(t["market"], t["target_price"]) for t in lists["AAA"]["targets"]] == [
        ("Q", 1.0), ("X", 100.0), ("Y", None), ("Y", 120.0), ("Y", 120.0)]


def test_alert_text_names_asset_market_and_price(spark):
    msgs = AL.alert_messages(AL.match_alarms(stored_rows(spark), alarm_table(spark))).collect()
    for m in msgs:
        assert "AAA" in m["message"] and "Y" in m["message"] and "125" in m["message"]
        assert m["msg_key"] == b"AAA"
    tiny = spark.createDataFrame([(0.00001234,)], "p double").select(AL.decimal_text(F.col("p")).alias("t")).first()
    assert tiny["t"] == "0.00001234"


def test_window_helper_is_half_open(spark):
    df = spark.createDataFrame([(ts("2024-01-01 00:00"),), (ts("2024-01-02 00:00"),)], "updated_at timestamp")
    from marketpulse.operators.runs import in_window
    kept = in_window(df, times.utc_literal("2024-01-02 00:00:00"), 24).collect()
    assert len(kept) == 1
