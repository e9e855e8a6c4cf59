"""Test helpers: building small tables, brute-force references and engine-neutral comparison."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd
from pyspark.sql import functions as F

UTC = dt.timezone.utc

TABLES = ["tick_log", "asset_snapshots", "quote_polls", "feed_messages", "holding_ledger", "price_alarms",
          "exchange_list"]


def ts(text: str) -> dt.datetime:
    """A UTC timestamp from ``YYYY-MM-DD HH:MM[:SS[.f]]`` text."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_tables(spark, folder: str, frames: dict) -> str:
    """Write Spark DataFrames as ``<name>.parquet`` tables under ``folder``."""
    for name, df in frames.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(UTC).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (bytes, str)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def _close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def _key(row):
    return tuple((x is None, str(type(x)), round(x, 6) if isinstance(x, float) else x) for x in row)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False) -> None:
    """Equal row multisets (or sequences), floats compared with a relative tolerance."""
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = rows_of(got), rows_of(expected)
    assert len(g) == len(e), f"{len(g)} rows against {len(e)}"
    if not ordered:
        g, e = sorted(g, key=_key), sorted(e, key=_key)
    for i, (a, b) in enumerate(zip(g, e)):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            assert _close(x, y), f"row {i}: {a} != {b}"


def segment_brute_force(rows) -> dict:
    """Sequential reference for run numbering: ``{seq: (group_id, is_late)}``.

    ``rows`` are ``(seq, asset_id, updated_at, price)``; rows with null price are skipped.
    """
    out, state = {}, {}
    for seq, asset, t, price in sorted(rows, key=lambda r: r[0]):
        if price is None or (isinstance(price, float) and math.isnan(price)):
            continue
        st = state.get(asset)
        if st is None:
            state[asset] = {"max": t, "price": price, "dir": 1, "g": 1}
            out[seq] = (1, False)
            continue
        if t <= st["max"]:
            out[seq] = (st["g"], True)
            continue
        st["max"] = t
        if (price < st["price"] and st["dir"] == 1) or (price > st["price"] and st["dir"] == -1):
            st["dir"] = -st["dir"]
            st["g"] += 1
        st["price"] = price
        out[seq] = (st["g"], False)
    return out


def split_by_seq(df, n_parts: int):
    """Contiguous ``seq`` ranges of ``df``, oldest first."""
    cuts = df.approxQuantile("seq", [i / n_parts for i in range(1, n_parts)], 0.0)
    edges = [None, *cuts, None]
    parts = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("seq") > lo)
        if hi is not None:
            cond = cond & (F.col("seq") <= hi)
        parts.append(df.where(cond))
    return parts


def stage(parts, staged: str) -> None:
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{staged}/{i}")


def arrive(spark, staged: str, watched: str, ids) -> None:
    """Copy staged parts into the watched folder, one file each, oldest first."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path
    for i in ids:
        src = path(f"{staged}/{i}")
        fs = src.getFileSystem(conf)
        files = [s.getPath() for s in fs.listStatus(src) if s.getPath().getName().endswith(".parquet")]
        for j, f in enumerate(files):
            jvm.org.apache.hadoop.fs.FileUtil.copy(fs, f, fs, path(f"{watched}/part-{i:03d}-{j:03d}.parquet"),
                                                   False, conf)
