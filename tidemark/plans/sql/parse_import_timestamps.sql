WITH r AS (SELECT * FROM topic_records WHERE topic = 'dbTxntransactions'),
t AS (
  SELECT seq, CASE WHEN CASE WHEN json_valid(rec_value) THEN json_type(rec_value) = 'OBJECT' ELSE false END
                   THEN json_extract_string(rec_value, '$.transactionTimestamp') END AS ts_text
  FROM r
)
SELECT seq, ts_text,
       coalesce(try_strptime(ts_text, '%Y-%m-%dT%H:%M:%S.%g%z'),
                try_strptime(regexp_replace(ts_text, 'Z$', '+0000'), '%Y-%m-%dT%H:%M:%S.%g%z')) AS ts
FROM t
