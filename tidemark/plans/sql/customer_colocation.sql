SELECT DISTINCT seq, customer_id, first_name, last_name, card_number, item, department, employee_id,
       quantity, price, ts, zip_code, store_id
FROM purchases
