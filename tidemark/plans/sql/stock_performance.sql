WITH t AS (SELECT DISTINCT * FROM trades WHERE symbol IS NOT NULL),
l AS (
  SELECT *, row_number() OVER w AS k,
         lag(share_price, 1) OVER w AS p1, lag(share_price, 2) OVER w AS p2,
         lag(shares, 1) OVER w AS s1, lag(shares, 2) OVER w AS s2
  FROM t WINDOW w AS (PARTITION BY symbol ORDER BY seq)
),
a AS (
  SELECT *,
         CASE WHEN k >= 3 THEN CAST(printf('%.2f', ((p2 + p1) + share_price) / 3) AS DOUBLE) ELSE 0.0 END AS price_average,
         CASE WHEN k >= 3 THEN CAST(printf('%.2f', ((CAST(s2 AS DOUBLE) + s1) + shares) / 3) AS DOUBLE) ELSE 0.0 END AS volume_average
  FROM l
)
SELECT seq, symbol, share_price, shares, price_average,
       CASE WHEN price_average <= 0 THEN 0.0 ELSE CAST(printf('%.2f', (share_price / price_average - 1) * 100) AS DOUBLE) END AS price_change_pct,
       volume_average,
       CASE WHEN volume_average <= 0 THEN 0.0 ELSE CAST(printf('%.2f', (shares / volume_average - 1) * 100) AS DOUBLE) END AS volume_change_pct
FROM a
