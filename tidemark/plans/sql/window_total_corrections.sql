WITH t AS (SELECT DISTINCT * FROM trades),
e AS (
  SELECT *, epoch_us(coalesce(ts, arrived)) AS eu,
         max(epoch_us(coalesce(ts, arrived))) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st
  FROM t
),
w AS (SELECT *, eu - (eu % 3000000 + 3000000) % 3000000 AS ws FROM e),
f AS (SELECT *, coalesce(ws + 3000000 + 2000000 <= st, false) AS late FROM w WHERE symbol IS NOT NULL)
SELECT symbol, make_timestamp(ws) AS window_start, make_timestamp(ws + 3000000) AS window_end,
       CAST(coalesce(sum(shares) FILTER (NOT late), 0) AS BIGINT) AS live_shares,
       count(*) FILTER (NOT late) AS live_trades,
       CAST(coalesce(sum(shares) FILTER (late), 0) AS BIGINT) AS late_shares,
       count(*) FILTER (late) AS late_trades,
       CAST(coalesce(sum(shares), 0) AS BIGINT) AS corrected_shares
FROM f GROUP BY symbol, ws HAVING count(*) FILTER (late) > 0
