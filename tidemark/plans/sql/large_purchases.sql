WITH p AS (SELECT DISTINCT * FROM purchases)
SELECT seq, customer_id, item, department, quantity, price, CAST(quantity AS DOUBLE) * price AS amount, ts,
       CASE WHEN card_number IS NULL THEN NULL
            WHEN length(card_number) >= 4 THEN 'xxxx-xxxx-xxxx-' || right(card_number, 4)
            ELSE 'xxxx-xxxx-xxxx-xxxx' END AS card_number
FROM p WHERE CAST(quantity AS DOUBLE) * price > 100.0
