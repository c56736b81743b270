WITH t AS (SELECT DISTINCT * FROM trades WHERE symbol IS NOT NULL),
p AS (SELECT symbol, last(share_price ORDER BY seq) AS last_price FROM t GROUP BY symbol),
h AS (
  SELECT customer_id, symbol, CAST(sum(CASE WHEN is_purchase THEN shares WHEN NOT is_purchase THEN -shares ELSE 0 END) AS BIGINT) AS net_shares,
         coalesce(sum(shares * share_price) FILTER (is_purchase), 0.0) AS paid,
         coalesce(sum(shares * share_price) FILTER (NOT is_purchase), 0.0) AS received
  FROM t WHERE customer_id IS NOT NULL GROUP BY customer_id, symbol
)
SELECT customer_id, symbol, net_shares, paid, received, last_price, net_shares * last_price AS market_value,
       received + net_shares * last_price - paid AS profit
FROM h JOIN p USING (symbol)
