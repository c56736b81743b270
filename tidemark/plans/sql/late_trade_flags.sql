WITH t AS (SELECT DISTINCT * FROM trades),
e AS (
  SELECT seq, coalesce(ts, arrived) AS event_ts,
         epoch_us(coalesce(ts, arrived)) - (epoch_us(coalesce(ts, arrived)) % 3000000 + 3000000) % 3000000 AS ws
  FROM t
),
s AS (
  SELECT *, max(event_ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time FROM e
)
SELECT seq, event_ts, make_timestamp(ws) AS window_start, make_timestamp(ws + 3000000) AS window_end, stream_time,
       coalesce(stream_time IS NOT NULL AND ws + 3000000 + 2000000 <= epoch_us(stream_time), false) AS is_late
FROM s
