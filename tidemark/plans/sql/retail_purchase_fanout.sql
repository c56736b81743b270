WITH p AS (SELECT DISTINCT * FROM purchases)
SELECT seq, customer_id, first_name, last_name,
       CASE WHEN card_number IS NULL THEN NULL
            WHEN length(card_number) >= 4 THEN 'xxxx-xxxx-xxxx-' || right(card_number, 4)
            ELSE 'xxxx-xxxx-xxxx-xxxx' END AS card_number,
       item, department, employee_id, quantity, price, ts, zip_code, store_id
FROM p
