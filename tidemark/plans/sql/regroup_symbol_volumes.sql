WITH r AS (
  SELECT * FROM topic_records
  WHERE topic = 'share-volume' AND rec_key IS NOT NULL
    AND (rec_value IS NULL OR (CASE WHEN json_valid(rec_value) THEN json_type(rec_value) = 'OBJECT' ELSE false END))
),
latest AS (
  SELECT rec_key, arg_max(struct_pack(v := rec_value), seq).v AS rec_value FROM r GROUP BY rec_key
),
p AS (
  SELECT rec_key, json_extract_string(rec_value, '$.industry') AS industry,
         coalesce(TRY_CAST(json_extract(rec_value, '$.volume') AS BIGINT), 0) AS volume
  FROM latest WHERE rec_value IS NOT NULL
)
SELECT industry, CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS symbol_count
FROM p WHERE industry IS NOT NULL GROUP BY industry
