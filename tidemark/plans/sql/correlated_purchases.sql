WITH p AS (SELECT DISTINCT * FROM purchases WHERE customer_id IS NOT NULL AND ts IS NOT NULL),
a AS (SELECT *, CASE WHEN price > 0 AND quantity > 0 THEN CAST(quantity AS DOUBLE) * price ELSE 0.0 END AS amt FROM p)
SELECT b.seq AS beer_seq, k.seq AS book_seq, b.customer_id,
       coalesce(b.last_name, 'null') || ',' || coalesce(b.first_name, 'null') AS customer_name,
       b.ts AS purchase_ts1, k.ts AS purchase_ts2,
       list_filter([b.item, k.item], lambda x: x IS NOT NULL) AS items,
       b.amt + k.amt AS total_amount
FROM a b JOIN a k ON b.customer_id = k.customer_id
WHERE lower(b.department) = 'beer' AND lower(k.department) = 'book'
  AND k.ts BETWEEN b.ts - INTERVAL 20 MINUTE AND b.ts + INTERVAL 20 MINUTE
