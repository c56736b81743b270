WITH r AS (
  SELECT * FROM topic_records
  WHERE topic = 'stock-transactions' AND rec_value IS NOT NULL
    AND CASE WHEN json_valid(rec_value) THEN json_type(rec_value) = 'OBJECT' ELSE false END
),
p AS (
  SELECT seq, json_extract_string(rec_value, '$.symbol') AS symbol,
         json_extract_string(rec_value, '$.industry') AS industry,
         coalesce(TRY_CAST(json_extract(rec_value, '$.shares') AS INTEGER), 0) AS shares,
         json_extract_string(rec_value, '$.transactionTimestamp') AS tt
  FROM r
),
d AS (SELECT * FROM p WHERE tt IS NULL OR try_strptime(tt, '%b %-d, %Y, %-I:%M:%S %p') IS NOT NULL),
v AS (
  SELECT symbol, arg_min(struct_pack(i := industry), seq).i AS industry, CAST(sum(shares) AS BIGINT) AS volume
  FROM d WHERE symbol IS NOT NULL GROUP BY symbol
),
k AS (
  SELECT industry, CAST(row_number() OVER (PARTITION BY industry ORDER BY volume DESC, symbol ASC) AS INTEGER) AS rank, symbol, volume
  FROM v WHERE industry IS NOT NULL
)
SELECT industry, rank, symbol, volume FROM k WHERE rank <= 3
