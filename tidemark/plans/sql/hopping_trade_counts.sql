WITH t AS (SELECT DISTINCT * FROM trades),
e AS (
  SELECT *, epoch_us(coalesce(ts, arrived)) AS eu,
         max(epoch_us(coalesce(ts, arrived))) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st
  FROM t
),
w AS (
  SELECT *, eu - (eu % 5000000 + 5000000) % 5000000 - i * 5000000 AS ws
  FROM e, (SELECT unnest(range(0, 4)) AS i)
)
SELECT customer_id, symbol, industry, make_timestamp(ws) AS window_start, make_timestamp(ws + 20000000) AS window_end,
       count(*) AS trade_count
FROM w WHERE ws + 20000000 > eu AND (st IS NULL OR ws + 20000000 + 86400000000 > st)
GROUP BY ALL
