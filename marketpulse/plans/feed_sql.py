"""Reference SQL (DuckDB dialect) for the feed decoding rules and the jobs built on them.

Validity is restated with DuckDB's JSON functions (``json_valid``,
``json_type``), independently of the Spark variant-based decoder.
"""

ISO_RE = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?"
NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')"


def _iso(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '{ISO_RE}') "
            f"THEN timezone('UTC', try_cast({expr} AS TIMESTAMP)) END")


DECODED_TICKS_SQL = f"""
SELECT seq, topic, published_at, asset_id, name, price, updated_at,
       COALESCE(is_obj AND asset_id <> '' AND price IS NOT NULL AND updated_at IS NOT NULL, false) AS valid
FROM (
  SELECT seq, topic, published_at,
         COALESCE(json_type(js) = 'OBJECT', false) AS is_obj,
         CASE WHEN json_type(js, '$.asset_id') = 'VARCHAR' THEN json_extract_string(js, '$.asset_id') END AS asset_id,
         CASE WHEN json_type(js, '$.name') = 'VARCHAR' THEN json_extract_string(js, '$.name') END AS name,
         CASE WHEN json_type(js, '$.price') IN {NUMBER_TYPES} THEN CAST(json_extract(js, '$.price') AS DOUBLE)
              WHEN json_type(js, '$.price') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(js, '$.price'), '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)')
              THEN CAST(json_extract_string(js, '$.price') AS DOUBLE) END AS price,
         CASE WHEN json_type(js, '$.updated_at') = 'VARCHAR'
              THEN {_iso("json_extract_string(js, '$.updated_at')")} END AS updated_at
  FROM (SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN payload END AS js
        FROM feed_messages WHERE topic = 'asset_data') m
) d
"""

DECODED_MATRIX_SQL = f"""
SELECT seq, topic, published_at, js, base_asset, quote_asset, updated_at,
       COALESCE(is_obj AND base_asset IS NOT NULL AND quote_asset IS NOT NULL AND updated_at IS NOT NULL,
                false) AS valid
FROM (
  SELECT seq, topic, published_at, js,
         COALESCE(json_type(js) = 'OBJECT', false) AS is_obj,
         CASE WHEN json_type(js, '$.base_asset') = 'VARCHAR'
              THEN json_extract_string(js, '$.base_asset') END AS base_asset,
         CASE WHEN json_type(js, '$.quote_asset') = 'VARCHAR'
              THEN json_extract_string(js, '$.quote_asset') END AS quote_asset,
         CASE WHEN json_type(js, '$.updated_at') = 'VARCHAR'
              THEN {_iso("json_extract_string(js, '$.updated_at')")} END AS updated_at
  FROM (SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN payload END AS js
        FROM feed_messages WHERE topic = 'market_data') m
) d
"""

STORED_TICKS_SQL = f"""
SELECT seq, asset_id, name, price, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY asset_id, updated_at ORDER BY seq) AS rn
  FROM ({DECODED_TICKS_SQL}) t WHERE valid
) x WHERE rn = 1
"""

STORED_MATRIX_SQL = f"""
SELECT seq, js, base_asset, quote_asset, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY base_asset, quote_asset, updated_at ORDER BY seq) AS rn
  FROM ({DECODED_MATRIX_SQL}) t WHERE valid
) x WHERE rn = 1
"""

INGEST_TICK_MESSAGES_SQL = STORED_TICKS_SQL

FEED_QUARANTINE_REPORT_SQL = f"""
WITH outcomes AS (
  SELECT topic, published_at,
         CASE WHEN NOT valid THEN 'invalid'
              WHEN seq = min(CASE WHEN valid THEN seq END) OVER (PARTITION BY valid, asset_id, updated_at)
              THEN 'stored' ELSE 'repeat' END AS outcome
  FROM ({DECODED_TICKS_SQL}) t
  UNION ALL
  SELECT topic, published_at,
         CASE WHEN NOT valid THEN 'invalid'
              WHEN seq = min(CASE WHEN valid THEN seq END) OVER (PARTITION BY valid, base_asset, quote_asset, updated_at)
              THEN 'stored' ELSE 'repeat' END AS outcome
  FROM ({DECODED_MATRIX_SQL}) m
)
SELECT topic, CAST(timezone('UTC', published_at) AS DATE) AS day, count(*) AS n_messages,
       count(*) FILTER (WHERE outcome = 'invalid') AS n_invalid,
       count(*) FILTER (WHERE outcome = 'repeat') AS n_repeat,
       count(*) FILTER (WHERE outcome = 'stored') AS n_stored
FROM outcomes GROUP BY ALL
"""

KNOWN_ASSETS_ONLY_SQL = f"""
WITH known AS (
  SELECT DISTINCT asset_id FROM asset_snapshots WHERE poll_id = (SELECT min(poll_id) FROM asset_snapshots)
), valid AS (
  SELECT seq, topic, asset_id FROM ({DECODED_TICKS_SQL}) t WHERE valid
  UNION ALL
  SELECT seq, topic, base_asset AS asset_id FROM ({DECODED_MATRIX_SQL}) m WHERE valid
)
SELECT v.seq, v.topic, v.asset_id, k.asset_id IS NOT NULL AS accepted
FROM valid v LEFT JOIN known k ON k.asset_id = v.asset_id
"""
