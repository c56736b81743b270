WITH v AS (
  SELECT smbl AS symbol, arg_min(struct_pack(i := indsty), txn_id).i AS industry, CAST(sum(coalesce(shrs, 0)) AS BIGINT) AS volume
  FROM db_transactions WHERE smbl IS NOT NULL GROUP BY smbl
),
r AS (
  SELECT industry, CAST(row_number() OVER (PARTITION BY industry ORDER BY volume DESC, symbol ASC) AS INTEGER) AS rank, symbol, volume
  FROM v WHERE industry IS NOT NULL
)
SELECT industry, rank, symbol, volume FROM r WHERE rank <= 3
