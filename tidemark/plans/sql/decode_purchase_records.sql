WITH r AS (
  SELECT * FROM topic_records
  WHERE topic = 'purchases' AND rec_value IS NOT NULL AND CASE WHEN json_valid(rec_value) THEN json_type(rec_value) = 'OBJECT' ELSE false END
),
p AS (
  SELECT seq, rec_value AS v,
         TRY_CAST(json_extract(rec_value, '$.purchaseDate.date.year') AS INTEGER) AS y,
         TRY_CAST(json_extract(rec_value, '$.purchaseDate.date.month') AS INTEGER) AS mo,
         TRY_CAST(json_extract(rec_value, '$.purchaseDate.date.day') AS INTEGER) AS d,
         TRY_CAST(json_extract(rec_value, '$.purchaseDate.time.hour') AS INTEGER) AS h,
         TRY_CAST(json_extract(rec_value, '$.purchaseDate.time.minute') AS INTEGER) AS mi,
         TRY_CAST(json_extract(rec_value, '$.purchaseDate.time.second') AS INTEGER) AS s,
         TRY_CAST(json_extract(rec_value, '$.purchaseDate.time.nano') AS BIGINT) AS ns
  FROM r
)
SELECT seq,
       json_extract_string(v, '$.firstName') AS first_name, json_extract_string(v, '$.lastName') AS last_name,
       json_extract_string(v, '$.customerId') AS customer_id, json_extract_string(v, '$.creditCardNumber') AS card_number,
       json_extract_string(v, '$.itemPurchased') AS item, json_extract_string(v, '$.department') AS department,
       json_extract_string(v, '$.employeeId') AS employee_id,
       coalesce(TRY_CAST(json_extract(v, '$.quantity') AS INTEGER), 0) AS quantity,
       coalesce(TRY_CAST(json_extract(v, '$.price') AS DOUBLE), 0.0) AS price,
       CASE WHEN y IS NOT NULL AND mo IS NOT NULL AND d IS NOT NULL AND h IS NOT NULL AND mi IS NOT NULL
                 AND s IS NOT NULL AND ns IS NOT NULL
            THEN make_timestamp(y, mo, d, h, mi, s + (ns // 1000) / 1000000.0) END AS ts,
       json_extract_string(v, '$.zipCode') AS zip_code, json_extract_string(v, '$.storeId') AS store_id
FROM p
