WITH t AS (SELECT DISTINCT * FROM trades),
e AS (SELECT *, coalesce(ts, arrived) AS et FROM t),
g AS (
  SELECT *, CASE WHEN lag(et) OVER w IS NULL OR et - lag(et) OVER w > INTERVAL 10 SECOND THEN 1 ELSE 0 END AS is_start
  FROM e WINDOW w AS (PARTITION BY customer_id, symbol, industry ORDER BY et, seq)
),
n AS (
  SELECT *, sum(is_start) OVER (PARTITION BY customer_id, symbol, industry ORDER BY et, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
),
s AS (
  SELECT customer_id, symbol, industry, min(et) AS session_start, max(et) AS session_end, count(*) AS trade_count
  FROM n WHERE industry IS NOT NULL GROUP BY customer_id, symbol, industry, sid
),
j AS (
  SELECT s.*, (SELECT arg_max(struct_pack(n := news), seq).n FROM industry_news x
               WHERE x.industry = s.industry AND x.ts <= s.session_end) AS news
  FROM s
)
SELECT customer_id, symbol, industry, session_start, session_end, trade_count, news,
       'Customer: ' || coalesce(customer_id, 'null') || ', Symbol: ' || coalesce(symbol, 'null') || ' - Purchased: '
       || CAST(trade_count AS VARCHAR) || chr(10) || chr(9) || 'News: ' || coalesce(news, 'null') || chr(10) AS message
FROM j
