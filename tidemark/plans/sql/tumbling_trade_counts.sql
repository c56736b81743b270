WITH t AS (SELECT DISTINCT * FROM trades),
e AS (
  SELECT *, epoch_us(coalesce(ts, arrived)) AS eu FROM t
),
s AS (
  SELECT *, eu - (eu % 20000000 + 20000000) % 20000000 AS ws,
         max(eu) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st
  FROM e
)
SELECT customer_id, symbol, industry, make_timestamp(ws) AS window_start, make_timestamp(ws + 20000000) AS window_end,
       count(*) AS trade_count
FROM s WHERE st IS NULL OR ws + 20000000 + 86400000000 > st
GROUP BY ALL
