WITH t AS (SELECT DISTINCT * FROM trades)
SELECT seq, coalesce(ts, arrived) AS event_ts, CASE WHEN ts IS NOT NULL THEN 'payload' ELSE 'record' END AS time_source
FROM t
