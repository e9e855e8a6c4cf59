"""Reference SQL (DuckDB dialect) for the exchange jobs.

Best venue and spread are computed relationally (one row per pair, poll and
listed exchange, then ranked), instead of over a price map.
"""

LATEST_POLL = "(SELECT max(poll_id) FROM quote_polls)"

SCAN_QUOTES_SQL = """
SELECT *, upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol_clean,
       COALESCE(upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) = base_asset || '-' || quote_asset, false)
         AS symbol_ok
FROM (SELECT DISTINCT * FROM quote_polls) q
"""

EXCHANGE_PRICES_SQL = """
SELECT q.poll_id, q.exchange_id, e.display_name, q.base_asset, q.quote_asset, q.price_unconverted, q.updated_at
FROM (SELECT DISTINCT * FROM quote_polls) q JOIN exchange_list e ON e.exchange_id = q.exchange_id
"""

EXCHANGE_COVERAGE_SQL = """
WITH q AS (SELECT DISTINCT * FROM quote_polls),
ids AS (SELECT exchange_id FROM exchange_list UNION SELECT exchange_id FROM q)
SELECT i.exchange_id,
       EXISTS (SELECT 1 FROM exchange_list e WHERE e.exchange_id = i.exchange_id) AS listed,
       (SELECT count(DISTINCT poll_id) FROM q WHERE q.exchange_id = i.exchange_id) AS n_polls,
       (SELECT count(*) FROM (SELECT DISTINCT base_asset, quote_asset FROM q WHERE q.exchange_id = i.exchange_id)) AS n_pairs,
       (SELECT count(*) FROM q WHERE q.exchange_id = i.exchange_id) AS n_quotes,
       (SELECT count(*) FROM q WHERE q.exchange_id = i.exchange_id AND q.price > 0) AS n_priced,
       (SELECT max(updated_at) FROM q WHERE q.exchange_id = i.exchange_id) AS last_updated_at
FROM ids i
"""

VENUE_SUMS = """
WITH q AS (SELECT DISTINCT * FROM quote_polls),
pairs AS (SELECT DISTINCT poll_id, base_asset, quote_asset FROM q),
sums AS (
  SELECT q.poll_id, q.base_asset, q.quote_asset, q.exchange_id, COALESCE(sum(q.price), 0.0) AS p
  FROM q JOIN exchange_list e ON e.exchange_id = q.exchange_id GROUP BY ALL
)
"""

BEST_EXCHANGE_SQL = VENUE_SUMS + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY poll_id, base_asset, quote_asset ORDER BY p DESC, exchange_id) AS rn
  FROM sums WHERE p > 0
)
SELECT pr.poll_id, pr.base_asset, pr.quote_asset, COALESCE(r.exchange_id, '') AS best_exchange,
       COALESCE(r.p, 0.0) AS best_price
FROM pairs pr LEFT JOIN ranked r ON r.poll_id = pr.poll_id AND r.base_asset = pr.base_asset
  AND r.quote_asset = pr.quote_asset AND r.rn = 1
"""

CROSS_EXCHANGE_SPREAD_SQL = VENUE_SUMS + """
, pos AS (SELECT * FROM sums WHERE p > 0),
agg AS (SELECT poll_id, base_asset, quote_asset, CAST(count(*) AS INTEGER) AS n_venues,
               min(p) AS low_price, max(p) AS high_price FROM pos GROUP BY ALL HAVING count(*) >= 2)
SELECT a.poll_id, a.base_asset, a.quote_asset, a.n_venues,
       (SELECT min(exchange_id) FROM pos WHERE pos.poll_id = a.poll_id AND pos.base_asset = a.base_asset
          AND pos.quote_asset = a.quote_asset AND pos.p = a.low_price) AS low_exchange, a.low_price,
       (SELECT min(exchange_id) FROM pos WHERE pos.poll_id = a.poll_id AND pos.base_asset = a.base_asset
          AND pos.quote_asset = a.quote_asset AND pos.p = a.high_price) AS high_exchange, a.high_price,
       (a.high_price - a.low_price) * 100.0 / a.low_price AS spread_pct
FROM agg a
"""

POLL_QUOTES = f"(SELECT DISTINCT * FROM quote_polls WHERE poll_id = {LATEST_POLL})"
TOP_BASE = f"(SELECT base_asset FROM {POLL_QUOTES} p GROUP BY base_asset ORDER BY count(*) DESC, base_asset LIMIT 1)"
TOP_QUOTE = f"(SELECT quote_asset FROM {POLL_QUOTES} p GROUP BY quote_asset ORDER BY count(*) DESC, quote_asset LIMIT 1)"

QUOTES_OF_ASSET_SQL = f"""
SELECT exchange_id, base_asset, quote_asset, price, updated_at FROM {POLL_QUOTES} q
WHERE base_asset = {TOP_BASE} OR quote_asset = {TOP_BASE}
"""

QUOTES_BY_BASE_SQL = f"""
SELECT exchange_id, base_asset, quote_asset, price, updated_at, count(*) OVER () AS n_quotes
FROM {POLL_QUOTES} q WHERE base_asset = {TOP_BASE}
"""

QUOTES_BY_QUOTE_SQL = f"""
SELECT exchange_id, base_asset, quote_asset, price, updated_at, count(*) OVER () AS n_quotes
FROM {POLL_QUOTES} q WHERE quote_asset = {TOP_QUOTE}
"""

QUOTES_BY_PAIR_SQL = f"""
WITH top AS (SELECT base_asset, quote_asset FROM {POLL_QUOTES} p GROUP BY ALL
             ORDER BY count(*) DESC, base_asset, quote_asset LIMIT 1)
SELECT q.exchange_id, q.price, q.updated_at, count(*) OVER () AS n_quotes
FROM {POLL_QUOTES} q JOIN top t ON t.base_asset = q.base_asset AND t.quote_asset = q.quote_asset
"""

STEPS = """
usable AS (SELECT * FROM quote_polls WHERE isfinite(price_unconverted) AND price_unconverted > 0 AND base_asset <> quote_asset
           AND exchange_id IN (SELECT exchange_id FROM exchange_list)),
both_ways AS (SELECT poll_id, exchange_id, base_asset AS a, quote_asset AS b, price_unconverted AS r FROM usable
              UNION ALL SELECT poll_id, exchange_id, quote_asset, base_asset, 1 / price_unconverted FROM usable)
"""

TRIANGULAR_ARBITRAGE_SQL = f"""
WITH {STEPS}, steps AS (SELECT poll_id, exchange_id, a, b, max(r) AS r FROM both_ways GROUP BY ALL)
SELECT s.poll_id, s.exchange_id, s.a AS asset_1, t.a AS asset_2, u.a AS asset_3, (s.r * t.r * u.r - 1) * 100 AS gain_pct
FROM steps s JOIN steps t ON t.a = s.b AND t.poll_id = s.poll_id AND t.exchange_id = s.exchange_id
JOIN steps u ON u.a = t.b AND u.b = s.a AND u.poll_id = s.poll_id AND u.exchange_id = s.exchange_id
WHERE s.a < t.a AND s.a < u.a AND s.r * t.r * u.r > 1
"""

CONVERSION_RATES_SQL = f"""
WITH RECURSIVE {STEPS}, steps AS (SELECT poll_id, a, b, max(r) AS r FROM both_ways GROUP BY ALL),
routes AS (SELECT DISTINCT poll_id, a AS asset_id, 0 AS n_steps, 1.0::DOUBLE AS rate, [a] AS route FROM steps WHERE a = 'USDT'
           UNION ALL SELECT s.poll_id, s.a, n_steps + 1, s.r * rate, [s.a] || route FROM steps s JOIN routes t
           ON s.poll_id = t.poll_id AND s.b = t.asset_id WHERE n_steps < 6 AND NOT list_contains(route, s.a)),
best AS (SELECT poll_id, asset_id, min(n_steps) AS n_steps, max_by(rate, (-n_steps, rate)) AS rate FROM routes GROUP BY ALL)
SELECT DISTINCT s.poll_id, s.a AS asset_id, n_steps, rate FROM steps s LEFT JOIN best b ON b.poll_id = s.poll_id AND b.asset_id = s.a
WHERE s.a <> 'USDT'
"""
