WITH t AS (SELECT DISTINCT * FROM trades)
SELECT symbol,
       arg_min(struct_pack(i := industry), seq).i AS industry,
       CAST(sum(shares) AS BIGINT) AS volume,
       count(*) AS trade_count
FROM t WHERE symbol IS NOT NULL
GROUP BY symbol
