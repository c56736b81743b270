WITH r AS (
  SELECT * FROM topic_records
  WHERE topic = 'click-events' AND rec_value IS NOT NULL AND CASE WHEN json_valid(rec_value) THEN json_type(rec_value) = 'OBJECT' ELSE false END
)
SELECT seq, json_extract_string(rec_value, '$.symbol') AS symbol,
       CASE WHEN json_extract(rec_value, '$.clickInstance') IS NOT NULL
            AND json_type(json_extract(rec_value, '$.clickInstance')) <> 'NULL' THEN
         make_timestamp(coalesce(TRY_CAST(json_extract(rec_value, '$.clickInstance.seconds') AS BIGINT), 0) * 1000000
                        + coalesce(TRY_CAST(json_extract(rec_value, '$.clickInstance.nanos') AS BIGINT), 0) // 1000) END AS ts,
       json_extract_string(rec_value, '$.pageLink') AS page_link
FROM r
