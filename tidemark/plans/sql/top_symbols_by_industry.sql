WITH t AS (SELECT DISTINCT * FROM trades),
v AS (
  SELECT symbol, arg_min(struct_pack(i := industry), seq).i AS industry, CAST(sum(shares) AS BIGINT) AS volume
  FROM t WHERE symbol IS NOT NULL GROUP BY symbol
),
r AS (
  SELECT industry, CAST(row_number() OVER (PARTITION BY industry ORDER BY volume DESC, symbol ASC) AS INTEGER) AS rank,
         symbol, volume
  FROM v WHERE industry IS NOT NULL
)
SELECT industry, rank, symbol, volume FROM r WHERE rank <= 3
