WITH p AS (
  SELECT DISTINCT seq, customer_id, lower(department) AS d, epoch_us(ts) AS us FROM purchases
  WHERE customer_id IS NOT NULL AND department IS NOT NULL AND ts IS NOT NULL
)
SELECT a.d AS department_a, b.d AS department_b, count(*) AS purchase_pairs,
       count(DISTINCT a.customer_id) AS customers
FROM p a JOIN p b ON a.customer_id = b.customer_id AND a.d < b.d AND abs(a.us - b.us) <= 1200000000
GROUP BY ALL
