WITH r AS (
  SELECT seq, rec_key, json_extract_string(rec_value, '$.industry') AS industry,
         coalesce(TRY_CAST(json_extract(rec_value, '$.volume') AS BIGINT), 0) AS volume
  FROM topic_records
  WHERE topic = 'share-volume' AND rec_key IS NOT NULL
    AND (rec_value IS NULL OR (CASE WHEN json_valid(rec_value) THEN json_type(rec_value) = 'OBJECT' ELSE false END))
),
latest AS (
  SELECT rec_key, l.industry AS industry, l.volume AS volume
  FROM (SELECT rec_key, arg_max(struct_pack(industry := industry, volume := volume), seq) AS l FROM r GROUP BY rec_key)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY industry ORDER BY volume DESC, rec_key) AS rank
  FROM latest WHERE industry IS NOT NULL
),
lines AS (
  SELECT industry, '[' || industry || ']: ' || string_agg(
    CAST(rank AS VARCHAR) || ')' || rec_key || ':' || format('{:,}', volume) || ' ', '' ORDER BY rank) AS report
  FROM ranked WHERE rank <= 3 GROUP BY industry
)
SELECT DISTINCT r.industry, coalesce(report, '') AS report
FROM r LEFT JOIN lines USING (industry) WHERE r.industry IS NOT NULL
