WITH r AS (
  SELECT * FROM topic_records
  WHERE topic = 'stock-transactions' AND rec_value IS NOT NULL
    AND CASE WHEN json_valid(rec_value) THEN json_type(rec_value) = 'OBJECT' ELSE false END
),
p AS (
  SELECT seq, rec_key,
         json_extract_string(rec_value, '$.symbol') AS symbol, json_extract_string(rec_value, '$.sector') AS sector,
         json_extract_string(rec_value, '$.industry') AS industry,
         coalesce(TRY_CAST(json_extract(rec_value, '$.shares') AS INTEGER), 0) AS shares,
         coalesce(TRY_CAST(json_extract(rec_value, '$.sharePrice') AS DOUBLE), 0.0) AS share_price,
         json_extract_string(rec_value, '$.customerId') AS customer_id,
         coalesce(TRY_CAST(json_extract(rec_value, '$.purchase') AS BOOLEAN), false) AS is_purchase,
         json_extract_string(rec_value, '$.transactionTimestamp') AS tt
  FROM r
)
SELECT seq, rec_key, symbol, sector, industry, shares, share_price, customer_id, is_purchase,
       try_strptime(tt, '%b %-d, %Y, %-I:%M:%S %p') AS ts
FROM p WHERE tt IS NULL OR try_strptime(tt, '%b %-d, %Y, %-I:%M:%S %p') IS NOT NULL
