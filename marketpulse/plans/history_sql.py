"""Reference SQL (DuckDB dialect) for the tick history jobs."""

from marketpulse.plans.runs_sql import SEGMENTED_TICKS_SQL

UTC_DAY = "CAST(timezone('UTC', updated_at) AS DATE)"

DEDUPE_TICK_HISTORY_SQL = f"""
SELECT seq, asset_id, name, price, updated_at, {UTC_DAY} AS day, n_copies FROM (
  SELECT *, row_number() OVER (PARTITION BY asset_id, updated_at ORDER BY seq) AS rn,
         count(*) OVER (PARTITION BY asset_id, updated_at) AS n_copies
  FROM tick_log
) x WHERE rn = 1
"""

DISTINCT_ASSETS_SQL = """
SELECT asset_id, count(*) AS n_ticks, min(updated_at) AS first_at, max(updated_at) AS last_at
FROM tick_log WHERE asset_id IS NOT NULL GROUP BY asset_id
"""

SCAN_TICK_RANGE_SQL = """
SELECT seq, asset_id, name, price, updated_at FROM tick_log
WHERE updated_at >= TIMESTAMPTZ '2025-03-02 00:00:00+00' AND updated_at < TIMESTAMPTZ '2025-03-03 00:00:00+00'
"""

HOURLY_CANDLES_SQL = f"""
WITH d AS (SELECT * FROM ({DEDUPE_TICK_HISTORY_SQL}) x WHERE price IS NOT NULL),
h AS (SELECT *, timezone('UTC', date_trunc('hour', timezone('UTC', updated_at))) AS hour FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY asset_id, hour ORDER BY updated_at) AS first_rank,
             row_number() OVER (PARTITION BY asset_id, hour ORDER BY updated_at DESC) AS last_rank FROM h)
SELECT asset_id, hour, max(price) FILTER (WHERE first_rank = 1) AS open, max(price) AS high, min(price) AS low,
       max(price) FILTER (WHERE last_rank = 1) AS close, count(*) AS n_ticks
FROM r GROUP BY asset_id, hour
"""

TICK_QUALITY_REPORT_SQL = f"""
WITH t AS (
  SELECT *, {UTC_DAY} AS day,
         row_number() OVER (PARTITION BY asset_id, updated_at ORDER BY seq) > 1 AS resent
  FROM tick_log
), late AS (
  SELECT asset_id, {UTC_DAY} AS day, count(*) FILTER (WHERE is_late) AS n_late
  FROM ({SEGMENTED_TICKS_SQL}) s GROUP BY ALL
)
SELECT t.asset_id, t.day, count(*) AS n_rows, count(*) FILTER (WHERE price IS NULL) AS n_null_price,
       count(*) FILTER (WHERE price = 0) AS n_zero_price, count(*) FILTER (WHERE resent) AS n_resent,
       COALESCE(any_value(l.n_late), 0) AS n_late
FROM t LEFT JOIN late l ON l.asset_id = t.asset_id AND l.day = t.day
GROUP BY t.asset_id, t.day
"""
