WITH p AS (SELECT DISTINCT * FROM purchases)
SELECT seq, customer_id, coalesce(last_name, 'null') || ',' || coalesce(first_name, 'null') AS customer_name,
       CAST(quantity AS DOUBLE) * price AS purchase_total,
       CAST(trunc(CAST(quantity AS DOUBLE) * price) AS BIGINT) AS points
FROM p
