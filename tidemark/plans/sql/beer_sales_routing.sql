WITH b AS (SELECT DISTINCT * FROM beer_shipments),
v AS (SELECT *, CASE WHEN epoch_us(record_ts) >= 0 THEN record_ts END AS valid_ts FROM b),
r AS (
  SELECT *, last_value(valid_ts IGNORE NULLS) OVER (PARTITION BY partition_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS event_ts
  FROM v
)
SELECT seq, partition_id, event_ts,
       CASE WHEN r.currency IN ('EUROS', 'POUNDS') THEN 'international' ELSE 'domestic' END AS route,
       r.currency AS original_currency, 'DOLLARS' AS currency,
       CAST(printf('%.2f', CASE WHEN r.currency IN ('EUROS', 'POUNDS') THEN total_sales / c.rate ELSE total_sales END) AS DOUBLE) AS total_sales_usd,
       cases, product_type
FROM r LEFT JOIN currency_rates c ON r.currency = c.currency
WHERE event_ts IS NOT NULL
