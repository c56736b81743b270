WITH t AS (SELECT DISTINCT * FROM trades WHERE customer_id IS NOT NULL),
e AS (SELECT *, coalesce(ts, arrived) AS et FROM t),
g AS (
  SELECT *, CASE WHEN lag(et) OVER w IS NULL OR et - lag(et) OVER w > INTERVAL 5 SECOND THEN 1 ELSE 0 END AS is_start
  FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY et, seq)
),
n AS (
  SELECT *, sum(is_start) OVER (PARTITION BY customer_id ORDER BY et, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
)
SELECT customer_id, min(et) AS session_start, max(et) AS session_end,
       CAST(sum(shares) AS BIGINT) AS total_shares,
       sum(CAST(shares AS DOUBLE) * share_price) AS total_price,
       CASE WHEN sum(shares) <> 0 THEN sum(CAST(shares AS DOUBLE) * share_price) / sum(shares) END AS average_price,
       count(*) AS trade_count
FROM n GROUP BY customer_id, sid
HAVING max(et) >= TIMESTAMPTZ '2025-06-09 00:00:00+00' AND min(et) <= TIMESTAMPTZ '2025-06-16 00:00:00+00'
