WITH t AS (SELECT DISTINCT * FROM trades)
SELECT seq, industry, shares,
       CAST(sum(shares) OVER (PARTITION BY industry ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_shares
FROM t WHERE industry IS NOT NULL
