WITH t AS (SELECT DISTINCT * FROM trades),
e AS (
  SELECT *, epoch_us(coalesce(ts, arrived)) AS eu,
         max(epoch_us(coalesce(ts, arrived))) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st
  FROM t
),
w AS (SELECT *, eu - (eu % 3000000 + 3000000) % 3000000 AS ws FROM e),
a AS (
  SELECT symbol, ws, CAST(sum(shares) AS BIGINT) AS total_shares
  FROM w WHERE symbol IS NOT NULL AND (st IS NULL OR ws + 3000000 + 2000000 > st)
  GROUP BY ALL
)
SELECT symbol, make_timestamp(ws) AS window_start, make_timestamp(ws + 3000000) AS window_end, total_shares,
       symbol || '@' || strftime(make_timestamp(ws), '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN ws % 1000000 = 0 THEN '' WHEN ws % 1000 = 0 THEN '.' || lpad(CAST((ws % 1000000) // 1000 AS VARCHAR), 3, '0') ELSE '.' || lpad(CAST(ws % 1000000 AS VARCHAR), 6, '0') END
         || 'Z->' || strftime(make_timestamp(ws + 3000000), '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN (ws + 3000000) % 1000000 = 0 THEN '' WHEN (ws + 3000000) % 1000 = 0 THEN '.' || lpad(CAST(((ws + 3000000) % 1000000) // 1000 AS VARCHAR), 3, '0') ELSE '.' || lpad(CAST((ws + 3000000) % 1000000 AS VARCHAR), 6, '0') END
         || 'Z' AS label
FROM a
