"""Reference SQL (DuckDB dialect) for holdings, valuation and the portfolio series."""

from marketpulse.plans.feed_sql import NUMBER_TYPES, STORED_MATRIX_SQL

KEY = "upper(regexp_replace(currency, '^\\s+|\\s+$', '', 'g'))"
AS_OF = "TIMESTAMPTZ '2025-03-03 00:00:00+00'"

UPSERT_HOLDINGS_SQL = f"""
SELECT {KEY} AS currency, COALESCE(sum(amount), 0.0) AS amount, count(*) AS n_entries,
       max(entered_at) AS last_entered_at
FROM holding_ledger GROUP BY 1
"""

HOLDING_BALANCE_HISTORY_SQL = f"""
SELECT entry_id, {KEY} AS currency, entered_at, amount,
       sum(COALESCE(amount, 0.0)) OVER (PARTITION BY {KEY} ORDER BY entered_at, entry_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
FROM holding_ledger
"""

VALUE_TICKS_SQL = f"""
SELECT t.seq, t.asset_id, t.updated_at, t.price, h.amount, t.price * h.amount AS value
FROM tick_log t JOIN ({UPSERT_HOLDINGS_SQL}) h ON h.currency = t.asset_id
WHERE t.price IS NOT NULL AND t.updated_at >= {AS_OF} - INTERVAL 24 HOUR AND t.updated_at < {AS_OF}
"""

MINUTE_MAX_VALUE_SQL = f"""
SELECT asset_id, timezone('UTC', date_trunc('minute', timezone('UTC', updated_at))) AS minute,
       max(value) AS max_value, count(*) AS n_ticks
FROM ({VALUE_TICKS_SQL}) v GROUP BY 1, 2
"""

PORTFOLIO_SERIES_SQL = f"""
SELECT minute, sum(max_value) AS total_value, count(*) AS n_assets
FROM ({MINUTE_MAX_VALUE_SQL}) m GROUP BY minute ORDER BY minute
"""

VALUE_HOLDINGS_SQL = f"""
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY base_asset ORDER BY updated_at DESC, seq ASC) AS rn
    FROM ({STORED_MATRIX_SQL}) s WHERE quote_asset = 'USDT'
  ) x WHERE rn = 1
), venue_prices AS (
  SELECT l.base_asset, e.exchange_id,
         CASE WHEN json_type(l.js, '$."' || e.exchange_id || '_price"') IN {NUMBER_TYPES}
              THEN CAST(json_extract(l.js, '$."' || e.exchange_id || '_price"') AS DOUBLE) END AS p
  FROM latest l, exchange_list e
), best AS (
  SELECT base_asset, exchange_id AS venue, p AS price FROM (
    SELECT *, row_number() OVER (PARTITION BY base_asset ORDER BY p DESC, exchange_id ASC) AS rn
    FROM venue_prices WHERE p > 0
  ) x WHERE rn = 1
)
SELECT h.currency, h.amount, COALESCE(b.venue, '') AS venue, b.price,
       CASE WHEN b.price IS NULL THEN 0.0 ELSE round(h.amount * b.price, 2) END AS value,
       h.currency || '/' || COALESCE(b.venue, '') AS label
FROM ({UPSERT_HOLDINGS_SQL}) h LEFT JOIN best b ON b.base_asset = h.currency
"""

LARGEST_HOLDING_SQL = f"""
WITH v AS (SELECT *, CAST(row_number() OVER (ORDER BY currency) - 1 AS INTEGER) AS position
           FROM ({VALUE_HOLDINGS_SQL}) x),
pick AS (SELECT label, position, value FROM v WHERE value > 0 ORDER BY value DESC, position LIMIT 1)
SELECT * FROM pick
UNION ALL
SELECT '', 0, 0.0 WHERE NOT EXISTS (SELECT 1 FROM pick)
"""

ALLOCATION_SHARE_SQL = f"""
WITH v AS (SELECT * FROM ({VALUE_HOLDINGS_SQL}) x WHERE value > 0),
top AS (SELECT currency FROM v ORDER BY value DESC, currency LIMIT 1)
SELECT currency, label, value, round(value * 100.0 / (SELECT sum(value) FROM v), 1) AS share_pct,
       currency = (SELECT currency FROM top) AS is_largest
FROM v
"""

WATCHLIST_SQL = f"""
WITH w AS (SELECT {KEY} AS asset_id, min(entered_at) AS watched_from FROM holding_ledger GROUP BY 1)
SELECT w.asset_id, w.watched_from,
       EXISTS (SELECT 1 FROM asset_snapshots s WHERE s.asset_id = w.asset_id) AS in_feed,
       (SELECT min(poll_id) FROM asset_snapshots s WHERE s.asset_id = w.asset_id
          AND s.polled_at >= w.watched_from) AS first_poll_id
FROM w
"""
