WITH t AS (SELECT DISTINCT * FROM trades),
e AS (
  SELECT *, epoch_us(coalesce(ts, arrived)) AS eu,
         max(epoch_us(coalesce(ts, arrived))) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st
  FROM t
),
w AS (SELECT *, eu - (eu % 3000000 + 3000000) % 3000000 AS ws FROM e)
SELECT symbol, make_timestamp(ws) AS window_start, make_timestamp(ws + 3000000) AS window_end,
       CAST(sum(shares) AS BIGINT) AS total_shares, count(*) AS trade_count
FROM w WHERE symbol IS NOT NULL AND (st IS NULL OR ws + 3000000 + 2000000 > st)
GROUP BY ALL
