WITH r AS (
  SELECT * FROM topic_records
  WHERE topic = 'stock-ticker' AND rec_key IS NOT NULL
    AND (rec_value IS NULL OR (CASE WHEN json_valid(rec_value) THEN json_type(rec_value) = 'OBJECT' ELSE false END))
),
l AS (SELECT rec_key, arg_max(struct_pack(v := rec_value, s := seq), seq) AS r FROM r GROUP BY rec_key)
SELECT rec_key AS symbol, coalesce(TRY_CAST(json_extract(r.v, '$.price') AS DOUBLE), 0.0) AS price, r.s AS seq
FROM l WHERE r.v IS NOT NULL
