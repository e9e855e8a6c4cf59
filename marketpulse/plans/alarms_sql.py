"""Reference SQL (DuckDB dialect) for alarm matching and completion.

The alarm's exchange price is read straight from the stored message's JSON
(``<EXCHANGE>_price``) instead of a decoded price map.
"""

from marketpulse.plans.feed_sql import NUMBER_TYPES, STORED_MATRIX_SQL

MATCH_ALARMS_SQL = f"""
WITH open_alarms AS (
  SELECT alarm_id, asset_id, upper(regexp_replace(market, '^\\s+|\\s+$', '', 'g')) AS market, target_price
  FROM price_alarms WHERE NOT COALESCE(completed, false) AND target_price IS NOT NULL
), rows AS (
  SELECT r.seq, r.base_asset, r.quote_asset, r.updated_at, a.alarm_id, a.market, a.target_price,
         json_type(r.js, '$."' || a.market || '_price"') AS kind,
         json_extract(r.js, '$."' || a.market || '_price"') AS raw
  FROM ({STORED_MATRIX_SQL}) r JOIN open_alarms a ON a.asset_id = r.base_asset
  WHERE contains(r.quote_asset, 'USD')
)
SELECT alarm_id, seq, base_asset AS asset_id, market, quote_asset, updated_at, CAST(raw AS DOUBLE) AS price
FROM rows WHERE kind IN {NUMBER_TYPES} AND CAST(raw AS DOUBLE) > target_price
"""

COMPLETE_ALARMS_SQL = f"""
SELECT a.alarm_id, m.fired_seq, COALESCE(a.completed, false) OR m.fired_seq IS NOT NULL AS completed
FROM price_alarms a
LEFT JOIN (SELECT alarm_id, min(seq) AS fired_seq FROM ({MATCH_ALARMS_SQL}) x GROUP BY alarm_id) m
  ON m.alarm_id = a.alarm_id
"""
