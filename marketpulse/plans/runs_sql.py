"""Reference SQL (DuckDB dialect) stating what the run reports return.

Written over views named like the stored tables.  Unlike the Spark jobs, it
numbers runs with one window per asset and finds run endpoints by joining
back to the ticks, so agreement checks both formulations.
"""

SEGMENTED_TICKS_SQL = """
WITH t AS (
  SELECT seq, asset_id, updated_at, price FROM tick_log WHERE price IS NOT NULL
), late AS (
  SELECT *, COALESCE(updated_at <= max(updated_at) OVER (
           PARTITION BY asset_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS is_late
  FROM t
), prev AS (
  SELECT *, last_value(CASE WHEN NOT is_late THEN price END IGNORE NULLS) OVER (
           PARTITION BY asset_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_price
  FROM late
), signs AS (
  SELECT *, CASE WHEN NOT is_late AND prev_price IS NOT NULL AND price <> prev_price
                 THEN sign(price - prev_price) END AS nz
  FROM prev
), dirs AS (
  SELECT *, COALESCE(last_value(nz IGNORE NULLS) OVER (
           PARTITION BY asset_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS dir_before
  FROM signs
)
SELECT seq, asset_id, updated_at, price,
       CAST(1 + sum(CASE WHEN nz IS NOT NULL AND nz <> dir_before THEN 1 ELSE 0 END) OVER (
           PARTITION BY asset_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS group_id,
       is_late
FROM dirs
"""


def run_bounds_sql(as_of: str = "2025-03-03 00:00:00", hours: int = 24) -> str:
    return f"""
WITH seg AS ({SEGMENTED_TICKS_SQL}),
win AS (
  SELECT * FROM seg
  WHERE updated_at >= TIMESTAMPTZ '{as_of}+00' - INTERVAL {hours} HOUR AND updated_at < TIMESTAMPTZ '{as_of}+00'
), b AS (
  SELECT asset_id, group_id, min(updated_at) AS first_at, max(updated_at) AS last_at, count(*) AS n_ticks
  FROM win GROUP BY asset_id, group_id
), fp AS (
  SELECT b.asset_id, b.group_id, w.price AS first_price,
         row_number() OVER (PARTITION BY b.asset_id, b.group_id ORDER BY w.seq) AS rn
  FROM b JOIN win w ON w.asset_id = b.asset_id AND w.group_id = b.group_id AND w.updated_at = b.first_at
), lp AS (
  SELECT b.asset_id, b.group_id, w.price AS last_price,
         row_number() OVER (PARTITION BY b.asset_id, b.group_id ORDER BY w.seq) AS rn
  FROM b JOIN win w ON w.asset_id = b.asset_id AND w.group_id = b.group_id AND w.updated_at = b.last_at
)
SELECT b.asset_id, b.group_id, b.first_at, b.last_at, fp.first_price, lp.last_price, b.n_ticks,
       CASE WHEN fp.first_price = 0 THEN NULL
            ELSE (lp.last_price - fp.first_price) * 100.0 / fp.first_price END AS change_pct
FROM b JOIN fp ON fp.asset_id = b.asset_id AND fp.group_id = b.group_id AND fp.rn = 1
       JOIN lp ON lp.asset_id = b.asset_id AND lp.group_id = b.group_id AND lp.rn = 1
"""


RUN_BOUNDS_SQL = run_bounds_sql()

THRESHOLD_MOVES_24H_SQL = f"""
SELECT asset_id, group_id, first_at, last_at, first_price, last_price, change_pct
FROM ({run_bounds_sql(hours=24)}) r WHERE change_pct < -10
ORDER BY change_pct ASC, asset_id, group_id
"""

THRESHOLD_MOVES_1H_SQL = f"""
SELECT asset_id, group_id, first_at, last_at, first_price, last_price, change_pct
FROM ({run_bounds_sql(hours=1)}) r WHERE change_pct < -10
ORDER BY change_pct ASC, asset_id, group_id
"""

BIGGEST_RISE_SQL = f"""
SELECT asset_id, group_id, first_at, last_at, first_price, last_price, change_pct
FROM ({RUN_BOUNDS_SQL}) r WHERE change_pct IS NOT NULL
ORDER BY change_pct DESC, asset_id, group_id LIMIT 1
"""

BIGGEST_DROP_SQL = f"""
SELECT asset_id, group_id, first_at, last_at, first_price, last_price, change_pct
FROM ({RUN_BOUNDS_SQL}) r WHERE change_pct IS NOT NULL
ORDER BY change_pct ASC, asset_id, group_id LIMIT 1
"""

BIGGEST_SWING_SQL = f"""
SELECT asset_id, group_id, first_at, last_at, first_price, last_price, change_pct, abs(change_pct) AS abs_change_pct
FROM ({RUN_BOUNDS_SQL}) r WHERE change_pct IS NOT NULL
ORDER BY abs(change_pct) DESC, asset_id, group_id LIMIT 1
"""

PRICE_SERIES_SQL = """
SELECT seq, updated_at, price,
       lpad(CAST(hour(updated_at AT TIME ZONE 'UTC') AS VARCHAR), 2, '0') || ':' ||
       lpad(CAST(minute(updated_at AT TIME ZONE 'UTC') AS VARCHAR), 2, '0') AS label
FROM tick_log
WHERE price IS NOT NULL
  AND asset_id = (SELECT asset_id FROM tick_log WHERE price IS NOT NULL
                  GROUP BY asset_id ORDER BY count(*) DESC, asset_id LIMIT 1)
  AND updated_at >= TIMESTAMPTZ '2025-03-03 00:00:00+00' - INTERVAL 24 HOUR
  AND updated_at < TIMESTAMPTZ '2025-03-03 00:00:00+00'
ORDER BY updated_at, seq
"""
