WITH t AS (SELECT DISTINCT * FROM trades)
SELECT industry, CAST(sum(shares) AS BIGINT) AS total_shares, count(*) AS trade_count
FROM t WHERE industry IS NOT NULL GROUP BY industry
