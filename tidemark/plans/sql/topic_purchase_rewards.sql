WITH r AS (
  SELECT * FROM topic_records
  WHERE topic = 'purchases' AND rec_value IS NOT NULL AND CASE WHEN json_valid(rec_value) THEN json_type(rec_value) = 'OBJECT' ELSE false END
),
p AS (
  SELECT seq,
         json_extract_string(rec_value, '$.firstName') AS first_name, json_extract_string(rec_value, '$.lastName') AS last_name,
         json_extract_string(rec_value, '$.customerId') AS customer_id,
         coalesce(TRY_CAST(json_extract(rec_value, '$.quantity') AS INTEGER), 0) AS quantity,
         coalesce(TRY_CAST(json_extract(rec_value, '$.price') AS DOUBLE), 0.0) AS price,
         TRY_CAST(json_extract(rec_value, '$.purchaseDate.date.year') AS INTEGER) AS y,
         TRY_CAST(json_extract(rec_value, '$.purchaseDate.date.month') AS INTEGER) AS mo,
         TRY_CAST(json_extract(rec_value, '$.purchaseDate.date.day') AS INTEGER) AS d,
         TRY_CAST(json_extract(rec_value, '$.purchaseDate.time.hour') AS INTEGER) AS h,
         TRY_CAST(json_extract(rec_value, '$.purchaseDate.time.minute') AS INTEGER) AS mi,
         TRY_CAST(json_extract(rec_value, '$.purchaseDate.time.second') AS INTEGER) AS s,
         TRY_CAST(json_extract(rec_value, '$.purchaseDate.time.nano') AS BIGINT) AS ns
  FROM r
),
q AS (
  SELECT *, CASE WHEN y IS NOT NULL AND mo IS NOT NULL AND d IS NOT NULL AND h IS NOT NULL AND mi IS NOT NULL
                      AND s IS NOT NULL AND ns IS NOT NULL
                 THEN make_timestamp(y, mo, d, h, mi, s + (ns // 1000) / 1000000.0) END AS ts
  FROM p WHERE customer_id IS NOT NULL
),
s AS (
  SELECT *, CAST(quantity AS DOUBLE) * price AS purchase_total,
         CAST(trunc(CAST(quantity AS DOUBLE) * price) AS BIGINT) AS points,
         lag(ts) OVER (PARTITION BY customer_id ORDER BY seq) AS prev_ts,
         row_number() OVER (PARTITION BY customer_id ORDER BY seq) AS rn
  FROM q
)
SELECT seq, customer_id, coalesce(last_name, 'null') || ',' || coalesce(first_name, 'null') AS customer_name,
       purchase_total, points,
       CAST(sum(points) OVER (PARTITION BY customer_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_points,
       CAST(CASE WHEN rn = 1 OR ts IS NULL OR prev_ts IS NULL THEN 0
                 ELSE date_diff('day', CAST(prev_ts AS DATE), CAST(ts AS DATE)) END AS INTEGER) AS days_from_last_purchase
FROM s
