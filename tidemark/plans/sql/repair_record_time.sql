WITH b AS (SELECT DISTINCT * FROM beer_shipments),
v AS (SELECT *, CASE WHEN epoch_us(record_ts) >= 0 THEN record_ts END AS valid_ts FROM b),
r AS (
  SELECT *, last_value(valid_ts IGNORE NULLS) OVER (PARTITION BY partition_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS event_ts
  FROM v
)
SELECT seq, partition_id, record_ts, event_ts, (epoch_us(record_ts) < 0 AND event_ts IS NOT NULL) AS repaired FROM r
