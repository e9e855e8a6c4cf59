"""Queries without reference SQL, checked against plain pandas and json re-computations."""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd
import pytest

from helpers import duck
from marketpulse.plans import alarms, assets, markets, runs
from marketpulse.plans import feed_sql
from marketpulse.streaming import ingest, stateful

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$")


def parse_iso(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    try:
        return pd.Timestamp(dt.datetime.fromisoformat(text))
    except ValueError:
        return None


def naive(ts):
    if ts is None or pd.isna(ts):
        return None
    ts = pd.Timestamp(ts)
    return ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo is not None else ts


def pandas_matrix(data_dir: str) -> dict:
    q = pd.read_parquet(f"{data_dir}/quote_polls.parquet").drop_duplicates()
    listed = sorted(pd.read_parquet(f"{data_dir}/exchange_list.parquet")["exchange_id"])
    out = {}
    for key, g in q.groupby(["poll_id", "base_asset", "quote_asset"]):
        prices = {e: float(g.loc[g["exchange_id"] == e, "price"].dropna().sum()) for e in listed}
        out[key] = (naive(g["updated_at"].max()), prices, len(g))
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_price_matrix_brute_force(spark, data_root, which):
    d = f"{data_root}/{which}"
    expected = pandas_matrix(d)
    got = {(r["poll_id"], r["base_asset"], r["quote_asset"]): r for r in markets.price_matrix(spark, d).collect()}
    assert set(got) == set(expected)
    for k, (u, prices, n) in expected.items():
        r = got[k]
        assert naive(r["updated_at"]) == u and r["n_quotes"] == n
        assert r["prices"].keys() == prices.keys()
        for e, p in prices.items():
            assert r["prices"][e] == pytest.approx(p, rel=1e-12, abs=1e-12)


def test_matrix_derivatives(spark, sf001):
    matrix = {(r["poll_id"], r["base_asset"], r["quote_asset"]): r for r in markets.price_matrix(spark, sf001).collect()}
    usd = {(r["poll_id"], r["base_asset"], r["quote_asset"]) for r in markets.usd_quoted(spark, sf001).collect()}
    assert usd == {k for k in matrix if "USD" in k[2]}
    for r in markets.invert_prices(spark, sf001).collect():
        m = matrix[(r["poll_id"], r["base_asset"], r["quote_asset"])]["prices"]
        assert r["inverse_prices"] == {k: (0.0 if not v else 1.0 / v) for k, v in m.items()}
    latest = max(k[0] for k in matrix)
    poll = {(b, q): v for (p, b, q), v in matrix.items() if p == latest}
    rates = markets.pair_rate(spark, sf001).collect()
    wanted = set(poll) | {(q, b) for b, q in poll}
    assert {(r["base_asset"], r["quote_asset"]) for r in rates} == wanted
    for r in rates:
        pair = (r["base_asset"], r["quote_asset"])
        if pair in poll:
            assert not r["inverted"] and r["prices"] == poll[pair]["prices"]
        else:
            src = poll[(pair[1], pair[0])]["prices"]
            assert r["inverted"] and r["prices"] == {k: (0.0 if not v else 1.0 / v) for k, v in src.items()}


def stored_pair_payloads(d: str) -> pd.DataFrame:
    stored = duck(d).execute(feed_sql.STORED_MATRIX_SQL).df()
    msgs = pd.read_parquet(f"{d}/feed_messages.parquet")[["seq", "payload"]]
    return stored.merge(msgs, on="seq")


def json_prices(payload: str) -> dict:
    obj = json.loads(payload)
    return {k[: -len("_price")]: float(v) for k, v in obj.items()
            if k.endswith("_price") and isinstance(v, (int, float)) and not isinstance(v, bool)}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matrix_ingest_round_trip(spark, data_root, which):
    d = f"{data_root}/{which}"
    expected = stored_pair_payloads(d)
    got = {r["seq"]: r for r in ingest.ingest_matrix_messages(spark, d).collect()}
    assert set(got) == set(expected["seq"])
    for r in expected.itertuples():
        g = got[r.seq]
        assert (g["base_asset"], g["quote_asset"]) == (r.base_asset, r.quote_asset)
        assert g["prices"] == json_prices(r.payload)


def test_latest_quote_brute_force(spark, sf001):
    s = stored_pair_payloads(sf001)
    s = s[s["quote_asset"] == "USDT"].sort_values(["updated_at", "seq"], ascending=[False, True])
    expected = s.groupby("base_asset").head(1)
    got = {r["base_asset"]: r for r in markets.latest_quote(spark, sf001).collect()}
    assert set(got) == set(expected["base_asset"])
    for r in expected.itertuples():
        assert got[r.base_asset]["seq"] == r.seq and got[r.base_asset]["prices"] == json_prices(r.payload)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_open_alarms_brute_force(spark, data_root, which):
    d = f"{data_root}/{which}"
    a = pd.read_parquet(f"{d}/price_alarms.parquet")
    a = a[~a["completed"].fillna(False).astype(bool)].copy()
    a["market"] = a["market"].str.strip().str.upper()
    got = {r["asset_id"]: r for r in alarms.open_alarms(spark, d).collect()}
    assert set(got) == set(a["asset_id"])
    for asset, g in a.groupby("asset_id"):
        g = g.assign(nullfirst=g["target_price"].notna()).sort_values(["market", "nullfirst", "target_price", "alarm_id"])
        expected = [(m, None if pd.isna(t) else t) for m, t in zip(g["market"], g["target_price"])]
        assert got[asset]["n_open"] == len(g)
        assert [(t["market"], t["target_price"]) for t in got[asset]["targets"]] == expected


def test_alert_messages_name_their_alert(spark, sf001):
    for r in alarms.alert_messages(spark, sf001).collect():
        assert r["asset_id"] in r["message"] and r["market"] in r["message"]
        assert re.search(r"\d+(\.\d+)?", r["message"]) and r["msg_key"] == r["asset_id"].encode()
        shown = re.findall(r"at (\S+),", r["message"])[0]
        assert float(shown) == pytest.approx(r["price"], rel=1e-12)


def watch_from(d: str) -> dict:
    ledger = pd.read_parquet(f"{d}/holding_ledger.parquet")
    ledger["key"] = ledger["currency"].str.strip().str.upper()
    return {k: naive(v) for k, v in ledger.groupby("key")["entered_at"].min().items()}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_produce_tick_messages_brute_force(spark, data_root, which):
    d = f"{data_root}/{which}"
    snaps = pd.read_parquet(f"{d}/asset_snapshots.parquet").drop_duplicates()
    snaps["polled_at"] = snaps["polled_at"].map(naive)
    start = snaps.loc[snaps["poll_id"] == snaps["poll_id"].min(), "polled_at"].min()
    watch = watch_from(d)
    snaps["ts"] = snaps["updated_at"].map(parse_iso)
    snaps = snaps[snaps["ts"].notna() & snaps["asset_id"].isin(watch.keys())]
    snaps = snaps[snaps["polled_at"] >= snaps["asset_id"].map(watch)]
    expected = set()
    for asset, g in snaps.sort_values(["poll_id", "updated_at", "price"]).groupby("asset_id"):
        last = None
        for r in g.itertuples():
            if r.updated_at == last:
                continue
            last = r.updated_at
            expected.add((r.poll_id, asset, 0, r.ts, r.price))
            for lag, change, limit in ((1, r.change_1h, dt.timedelta(minutes=30)),
                                       (24, r.change_24h, dt.timedelta(hours=12))):
                if r.polled_at < start + limit and r.price is not None and not pd.isna(change) \
                        and not pd.isna(r.price):
                    expected.add((r.poll_id, asset, lag, r.ts - dt.timedelta(hours=lag), r.price + change))
    got = stateful.produce_tick_messages(spark, d).toPandas()
    keys = {(r.poll_id, r.asset_id, r.lag_hours, naive(r.updated_at)) for r in got.itertuples()}
    assert keys == {e[:4] for e in expected}
    for r in got.itertuples():
        v = json.loads(r.value)
        assert v["asset_id"] == r.asset_id and r.msg_key == r.asset_id.encode()
        assert parse_iso(v["updated_at"]) == naive(r.updated_at)


def test_produce_matrix_messages_rule(spark, sf001):
    matrix = pandas_matrix(sf001)
    q = pd.read_parquet(f"{sf001}/quote_polls.parquet")
    poll_start = {p: naive(t) for p, t in q.groupby("poll_id")["polled_at"].min().items()}
    watch = watch_from(sf001)
    expected, last = set(), {}
    for (p, b, qa) in sorted(matrix):
        if b not in watch or poll_start[p] < watch[b]:
            continue
        u = matrix[(p, b, qa)][0]
        if last.get((b, qa), object()) != u:
            expected.add((p, b, qa))
        last[(b, qa)] = u
    got = stateful.produce_matrix_messages(spark, sf001).toPandas()
    assert {(r.poll_id, r.base_asset, r.quote_asset) for r in got.itertuples()} == expected
    for r in got.itertuples():
        v = json.loads(r.value)
        assert (v["base_asset"], v["quote_asset"]) == (r.base_asset, r.quote_asset)
        assert {k[:-6]: x for k, x in v.items() if k.endswith("_price")} == dict(r.prices)
        assert r.msg_key == (r.base_asset + r.quote_asset).encode()


def test_warmup_backfill_rule(spark, sf001):
    ticks = assets.backfill_ticks(spark, sf001).toPandas()
    snaps = pd.read_parquet(f"{sf001}/asset_snapshots.parquet")
    polled = {p: naive(t) for p, t in snaps.groupby("poll_id")["polled_at"].min().items()}
    start = min(polled.values())
    age = ticks["poll_id"].map(polled) - start
    keep = (ticks["lag_hours"] == 0) | ((ticks["lag_hours"] == 1) & (age < pd.Timedelta(minutes=30))) \
        | ((ticks["lag_hours"] == 24) & (age < pd.Timedelta(hours=12)))
    expected = {(r.poll_id, r.asset_id, r.lag_hours) for r in ticks[keep].itertuples()}
    got = stateful.stream_warmup_backfill(spark, sf001).toPandas()
    assert {(r.poll_id, r.asset_id, r.lag_hours) for r in got.itertuples()} == expected


def test_seed_exchanges_writes_once(spark, sf001, scratch):
    target = f"{scratch}/exchanges"
    first = sorted(r["market"] for r in markets.seed_exchanges(spark, sf001, target).collect())
    again = sorted(r["market"] for r in markets.seed_exchanges(spark, sf001, target).collect())
    listed = sorted(pd.read_parquet(f"{sf001}/exchange_list.parquet")["exchange_id"])
    assert first == again == listed


def test_mover_series_brute_force(spark, sf001):
    picks = {"rise": runs.biggest_rise(spark, sf001).first()["asset_id"],
             "drop": runs.biggest_drop(spark, sf001).first()["asset_id"]}
    t = pd.read_parquet(f"{sf001}/tick_log.parquet")
    t["updated_at"] = t["updated_at"].map(naive)
    cut = dt.datetime(2025, 3, 3)
    t = t[t["price"].notna() & (t["updated_at"] >= cut - dt.timedelta(hours=24)) & (t["updated_at"] < cut)]
    expected = {(s, int(q), f"{u:%H:%M}") for s, a in picks.items()
                for q, u in zip(t.loc[t["asset_id"] == a, "seq"], t.loc[t["asset_id"] == a, "updated_at"])}
    got = {(r["section"], r["seq"], r["label"]) for r in runs.mover_series(spark, sf001).collect()}
    assert got == expected
