WITH p AS (SELECT DISTINCT * FROM purchases)
SELECT seq, CAST(ts AS DATE) AS purchase_date,
       CAST(CAST(ts AS DATE) + CASE isodow(ts) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END AS DATE) AS next_workday
FROM p
