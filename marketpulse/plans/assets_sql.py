"""Reference SQL (DuckDB dialect) for the asset feed jobs."""

ISO_RE = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?"


def _iso(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{ISO_RE}') THEN timezone('UTC', try_cast({expr} AS TIMESTAMP)) END"


LATEST = "(SELECT max(poll_id) FROM asset_snapshots)"


def board_sql(measure: str, ascending: bool) -> str:
    order = "ASC" if ascending else "DESC"
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {measure} {order}, asset_id ASC, price ASC NULLS LAST) AS INTEGER) AS rank,
       asset_id, name, {measure}
FROM (SELECT DISTINCT * FROM asset_snapshots WHERE poll_id = {LATEST}) p
WHERE {measure} IS NOT NULL
ORDER BY rank LIMIT 5
"""


TOP_VOLUME_SQL = board_sql("volume_24h", False)
BOTTOM_VOLUME_SQL = board_sql("volume_24h", True)
TOP_CHANGE_1H_SQL = board_sql("change_1h", False)
BOTTOM_CHANGE_1H_SQL = board_sql("change_1h", True)

BOARDS = [("top_volume", "volume_24h", "DESC"), ("bottom_volume", "volume_24h", "ASC"),
          ("top_change_1h", "change_1h", "DESC"), ("bottom_change_1h", "change_1h", "ASC")]

LEADERBOARD_REPORT_SQL = "\nUNION ALL\n".join(f"""
SELECT * FROM (
  SELECT '{b}' AS board,
         CAST(row_number() OVER (ORDER BY {m} {o}, asset_id ASC, price ASC NULLS LAST) AS INTEGER) AS rank,
         asset_id, name, {m} AS value
  FROM (SELECT DISTINCT * FROM asset_snapshots WHERE poll_id = {LATEST}) p WHERE {m} IS NOT NULL
) x WHERE rank <= 5""" for b, m, o in BOARDS)

LEADERBOARD_HISTORY_SQL = "\nUNION ALL\n".join(f"""
SELECT * FROM (
  SELECT poll_id, polled_at, '{b}' AS board,
         CAST(row_number() OVER (PARTITION BY poll_id ORDER BY {m} {o}, asset_id ASC, price ASC NULLS LAST)
              AS INTEGER) AS rank,
         asset_id, {m} AS value
  FROM (SELECT DISTINCT * FROM asset_snapshots) p WHERE {m} IS NOT NULL
) x WHERE rank <= 5""" for b, m, o in BOARDS)

SCAN_ASSETS_SQL = f"""
SELECT poll_id, polled_at, asset_id, name, price, volume_24h, change_1h, change_24h, change_7d, status,
       {_iso("created_at")} AS created_at, {_iso("updated_at")} AS updated_at, updated_at AS updated_at_raw,
       {_iso("updated_at")} IS NOT NULL AS time_ok
FROM (SELECT DISTINCT * FROM asset_snapshots) s
"""

NORMALIZE_TIMESTAMPS_SQL = f"""
SELECT raw, {_iso("raw")} AS ts, strftime(timezone('UTC', {_iso("raw")}), '%Y-%m-%dT%H:%M:%S.%f') AS canonical
FROM (SELECT created_at AS raw FROM asset_snapshots UNION SELECT updated_at FROM asset_snapshots) t
WHERE raw IS NOT NULL
"""

CHANGED_SNAPSHOTS_SQL = """
SELECT poll_id, asset_id, name, price, updated_at FROM (
  SELECT *, lag(updated_at) OVER w AS prev, row_number() OVER w AS rn
  FROM (SELECT DISTINCT poll_id, asset_id, name, price, updated_at FROM asset_snapshots) s
  WINDOW w AS (PARTITION BY asset_id ORDER BY poll_id, updated_at, name, price)
) x WHERE rn = 1 OR prev IS DISTINCT FROM updated_at
"""

BACKFILL_TICKS_SQL = f"""
WITH s AS (SELECT * FROM ({SCAN_ASSETS_SQL}) x WHERE price IS NOT NULL AND time_ok)
SELECT poll_id, asset_id, 0 AS lag_hours, updated_at, price FROM s
UNION ALL
SELECT poll_id, asset_id, 1, updated_at - INTERVAL 1 HOUR, price + change_1h FROM s WHERE change_1h IS NOT NULL
UNION ALL
SELECT poll_id, asset_id, 24, updated_at - INTERVAL 24 HOUR, price + change_24h FROM s WHERE change_24h IS NOT NULL
"""

SNAPSHOT_QUALITY_REPORT_SQL = f"""
WITH polls AS (
  SELECT poll_id, min(polled_at) AS polled_at, count(*) AS n_rows, count(DISTINCT asset_id) AS n_assets,
         count(*) FILTER (WHERE price IS NULL) AS n_null_price,
         count(*) FILTER (WHERE {_iso("updated_at")} IS NULL) AS n_bad_time
  FROM asset_snapshots GROUP BY poll_id
), d AS (SELECT poll_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM asset_snapshots) x GROUP BY poll_id),
prev AS (SELECT poll_id, lag(poll_id) OVER (ORDER BY poll_id) AS prev_poll FROM polls),
pa AS (SELECT DISTINCT poll_id, asset_id FROM asset_snapshots),
missing AS (
  SELECT p.poll_id, count(*) AS n FROM prev p JOIN pa a ON a.poll_id = p.prev_poll
  WHERE NOT EXISTS (SELECT 1 FROM pa b WHERE b.poll_id = p.poll_id AND b.asset_id = a.asset_id)
  GROUP BY p.poll_id
)
SELECT p.poll_id, p.polled_at, p.n_rows, p.n_rows - d.n_distinct AS n_repeats, p.n_assets, p.n_null_price,
       p.n_bad_time, COALESCE(m.n, 0) AS n_missing
FROM polls p JOIN d ON d.poll_id = p.poll_id LEFT JOIN missing m ON m.poll_id = p.poll_id
"""

ASSET_BY_ID_ALL_SQL = """
SELECT poll_id, asset_id, name, price, volume_24h, change_1h, change_24h, change_7d, status, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY poll_id DESC) AS rn FROM asset_snapshots
) x WHERE rn = 1
"""
