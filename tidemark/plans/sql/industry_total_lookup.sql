WITH t AS (SELECT DISTINCT * FROM trades)
SELECT industry, CAST(sum(shares) AS BIGINT) AS total_shares,
       industry || ':' || CAST(CAST(sum(shares) AS BIGINT) AS VARCHAR) AS answer
FROM t WHERE industry IS NOT NULL GROUP BY industry
