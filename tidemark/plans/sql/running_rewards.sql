WITH p AS (SELECT DISTINCT * FROM purchases WHERE customer_id IS NOT NULL),
s AS (
  SELECT *, CAST(quantity AS DOUBLE) * price AS purchase_total,
         CAST(trunc(CAST(quantity AS DOUBLE) * price) AS BIGINT) AS points,
         lag(ts) OVER (PARTITION BY customer_id ORDER BY seq) AS prev_ts,
         row_number() OVER (PARTITION BY customer_id ORDER BY seq) AS rn
  FROM p
)
SELECT seq, customer_id, coalesce(last_name, 'null') || ',' || coalesce(first_name, 'null') AS customer_name,
       purchase_total, points,
       CAST(sum(points) OVER (PARTITION BY customer_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_points,
       CAST(CASE WHEN rn = 1 OR ts IS NULL OR prev_ts IS NULL THEN 0
                 ELSE date_diff('day', CAST(prev_ts AS DATE), CAST(ts AS DATE)) END AS INTEGER) AS days_from_last_purchase
FROM s
