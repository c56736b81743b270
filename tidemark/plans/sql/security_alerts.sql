WITH p AS (SELECT DISTINCT * FROM purchases)
SELECT seq, employee_id, ts AS purchase_ts, item, store_id, customer_id
FROM p WHERE lower(employee_id) = '0000'
