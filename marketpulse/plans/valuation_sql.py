"""Reference SQL (DuckDB dialect) for jobs on prices of the time: reconciliation, profit, gains, risk and recoveries."""

from marketpulse.plans.portfolio_sql import AS_OF, KEY, UPSERT_HOLDINGS_SQL
from marketpulse.plans.runs_sql import run_bounds_sql

RECONCILE_PRICES_SQL = """
WITH quotes AS (
  SELECT base_asset, updated_at AS quoted_at, min(struct_pack(e := exchange_id, p := price)) AS q
  FROM quote_polls
  WHERE exchange_id IN (SELECT exchange_id FROM exchange_list) AND isfinite(price) AND price > 0
  GROUP BY 1, 2
)
SELECT t.seq, t.asset_id, t.updated_at, t.price, CASE WHEN near THEN q.e END AS exchange_id, CASE WHEN near THEN quoted_at END AS quoted_at,
       CASE WHEN near THEN q.p END AS quote_price, CASE WHEN near THEN (price - q.p) * 100 / q.p END AS gap_pct
FROM (SELECT t.*, q.q, q.quoted_at, t.updated_at - q.quoted_at <= INTERVAL 1 HOUR AS near
      FROM tick_log t ASOF LEFT JOIN quotes q ON t.asset_id = q.base_asset AND t.updated_at >= q.quoted_at
      WHERE t.price IS NOT NULL) t
"""

PRICED = """
priced AS (SELECT asset_id, updated_at, min_by(price, seq) AS price FROM tick_log WHERE isfinite(price) AND price > 0 GROUP BY 1, 2),
firsts AS (SELECT asset_id, min_by(price, updated_at) AS first_price FROM priced GROUP BY 1)
"""

PORTFOLIO_PROFIT_SQL = f"""
WITH {PRICED},
entries AS (SELECT {KEY} AS currency, entered_at, COALESCE(amount, 0.0) AS amount FROM holding_ledger),
keys AS (SELECT currency, min(entered_at) AS since FROM entries GROUP BY 1),
grid AS (SELECT currency, since, (TIMESTAMP '2025-02-01' + INTERVAL (d) DAY) AT TIME ZONE 'UTC' AS day_start,
                (TIMESTAMP '2025-02-02' + INTERVAL (d) DAY) AT TIME ZONE 'UTC' AS day_end, DATE '2025-02-01' + d::INT AS day
         FROM keys, range(0, 30) r(d) WHERE since < (TIMESTAMP '2025-02-02' + INTERVAL (d) DAY) AT TIME ZONE 'UTC'),
asked AS (SELECT currency, day_start AS t FROM grid UNION SELECT currency, day_end FROM grid UNION SELECT currency, entered_at FROM entries),
answers AS (SELECT a.currency, a.t, COALESCE(p.price, f.first_price) AS price
            FROM asked a ASOF LEFT JOIN priced p ON a.currency = p.asset_id AND a.t > p.updated_at LEFT JOIN firsts f ON f.asset_id = a.currency),
sums AS (SELECT g.currency, g.day, g.day_start, g.day_end, sum(amount) AS amount,
                COALESCE(sum(amount) FILTER (entered_at < day_start), 0.0) AS open_amount,
                COALESCE(sum(amount * a.price) FILTER (entered_at >= day_start), 0.0) AS inflow
         FROM grid g JOIN entries e ON e.currency = g.currency AND e.entered_at < g.day_end
         JOIN answers a ON a.currency = e.currency AND a.t = e.entered_at GROUP BY ALL)
SELECT s.currency, s.day, s.amount, s.amount * z.price AS value, s.open_amount * o.price AS open_value,
       CASE WHEN z.price IS NOT NULL THEN inflow END AS inflow, s.amount * z.price - s.open_amount * o.price - inflow AS profit
FROM sums s JOIN answers z ON z.currency = s.currency AND z.t = s.day_end JOIN answers o ON o.currency = s.currency AND o.t = s.day_start
"""

PORTFOLIO_RISK_SQL = f"""
WITH {PRICED},
grid AS (SELECT h.currency, h.amount, {AS_OF} - INTERVAL (k) HOUR AS t FROM ({UPSERT_HOLDINGS_SQL}) h, range(0, 721) r(k)),
worth AS (SELECT g.currency, g.amount, g.t, g.amount * COALESCE(p.price, f.first_price) AS w
          FROM grid g ASOF LEFT JOIN priced p ON g.currency = p.asset_id AND g.t > p.updated_at JOIN firsts f ON f.asset_id = g.currency),
changes AS (SELECT *, w - lag(w) OVER (PARTITION BY currency ORDER BY t) AS c FROM worth),
totals AS (SELECT t, sum(c) AS total FROM changes WHERE c IS NOT NULL GROUP BY 1)
SELECT currency, any_value(amount) AS amount, max_by(w, t) AS value, stddev_pop(c) AS volatility,
       CASE WHEN var_pop(total) > 0 THEN covar_pop(c, total) / var_pop(total) END AS risk_share
FROM changes LEFT JOIN totals USING (t) GROUP BY currency
"""

REALIZED_GAINS_SQL = f"""
WITH {PRICED},
entries AS (SELECT {KEY} AS currency, entry_id AS id, entered_at AS t, amount > 0 AS is_added, abs(amount) AS units FROM holding_ledger WHERE amount <> 0),
lined AS (SELECT e.*, sum(units) OVER (PARTITION BY currency, is_added ORDER BY t, id ROWS UNBOUNDED PRECEDING) AS stop, COALESCE(p.price, first_price) AS price
          FROM entries e ASOF LEFT JOIN priced p ON e.currency = p.asset_id AND e.t > p.updated_at LEFT JOIN firsts f ON f.asset_id = e.currency),
shared AS (SELECT w.currency, w.id AS withdrawal_id, a.id AS addition_id, w.t AS withdrawn_at, a.t AS added_at,
                  least(w.stop, a.stop) - greatest(w.stop - w.units, a.stop - a.units) AS amount, a.price AS bought, w.price AS sold
           FROM lined w JOIN lined a ON w.currency = a.currency AND a.is_added AND NOT w.is_added)
SELECT * EXCLUDE (bought, sold), amount * bought AS cost, amount * sold AS proceeds, amount * sold - amount * bought AS gain
FROM shared WHERE amount > 1e-9
"""

FALL_RECOVERY_SQL = f"""
WITH falls AS (SELECT * EXCLUDE (n_ticks) FROM ({run_bounds_sql("2100-01-01 00:00:00", 2_000_000)}) WHERE change_pct < -10),
back AS (SELECT f.*, (SELECT min(t.updated_at) FROM tick_log t WHERE t.asset_id = f.asset_id AND t.updated_at > f.last_at AND t.price >= f.first_price)
                AS recovered_at FROM falls f)
SELECT b.* EXCLUDE (recovered_at), (SELECT min(t.price) FROM tick_log t WHERE t.asset_id = b.asset_id AND t.updated_at >= b.last_at
             AND (b.recovered_at IS NULL OR t.updated_at < b.recovered_at)) AS low_price, recovered_at, epoch_us(recovered_at - last_at) / 3.6e9 AS hours_down
FROM back b
"""

CO_MOVERS_SQL = f"""
WITH {PRICED},
grid AS (SELECT asset_id, first_price, {AS_OF} - INTERVAL (k) HOUR AS t FROM firsts, range(0, 721) r(k)),
hours AS (SELECT g.asset_id, g.t, COALESCE(p.price, first_price) AS price
          FROM grid g ASOF LEFT JOIN priced p ON g.asset_id = p.asset_id AND g.t > p.updated_at),
moves AS (SELECT asset_id, t, price / lag(price) OVER (PARTITION BY asset_id ORDER BY t) - 1 AS move FROM hours),
moving AS (SELECT * FROM moves WHERE move IS NOT NULL AND asset_id IN (SELECT asset_id FROM moves GROUP BY 1 HAVING max(move) > min(move))),
pairs AS (SELECT a.asset_id, b.asset_id AS other_id, corr(a.move, b.move) AS correlation
          FROM moving a JOIN moving b ON a.t = b.t AND a.asset_id <> b.asset_id GROUP BY 1, 2)
SELECT asset_id, row_number() OVER (PARTITION BY asset_id ORDER BY correlation DESC, other_id) AS rank, other_id, correlation
FROM pairs QUALIFY rank <= 5
"""
