SELECT topic, partition_id, count(*) AS records, min(rec_offset) AS first_offset, max(rec_offset) AS last_offset,
       count(*) FILTER (WHERE rec_key IS NULL) AS null_keys,
       count(*) FILTER (WHERE rec_value IS NULL) AS tombstones,
       count(*) FILTER (WHERE rec_value IS NOT NULL AND topic <> 'src-topic'
                        AND NOT coalesce(CASE WHEN json_valid(rec_value) THEN json_type(rec_value) = 'OBJECT' ELSE false END, false)) AS rejects,
       max(rec_ts) AS last_ts
FROM topic_records GROUP BY topic, partition_id
