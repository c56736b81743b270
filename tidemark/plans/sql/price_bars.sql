WITH t AS (SELECT DISTINCT * FROM trades),
e AS (SELECT *, epoch_us(coalesce(ts, arrived)) AS eu FROM t WHERE symbol IS NOT NULL),
b AS (SELECT *, eu - (eu % 60000000 + 60000000) % 60000000 AS bar FROM e)
SELECT symbol, make_timestamp(bar) AS bar_start, make_timestamp(bar + 60000000) AS bar_end,
       first(share_price ORDER BY eu, seq) AS open, max(share_price) AS high, min(share_price) AS low,
       last(share_price ORDER BY eu, seq) AS close, CAST(sum(shares) AS BIGINT) AS volume,
       sum(shares * share_price) / nullif(sum(shares), 0) AS average_price, count(*) AS trade_count
FROM b GROUP BY symbol, bar
