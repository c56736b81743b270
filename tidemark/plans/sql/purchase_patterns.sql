WITH p AS (SELECT DISTINCT * FROM purchases)
SELECT seq, zip_code, item, ts AS purchase_ts, CAST(quantity AS DOUBLE) * price AS amount FROM p
