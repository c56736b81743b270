WITH p AS (SELECT DISTINCT * FROM purchases),
r AS (
  SELECT *, CASE WHEN lower(department) = 'cafe' THEN 'cafe'
                 WHEN lower(department) = 'electronics' THEN 'electronics' END AS route
  FROM p
)
SELECT seq, route, department, customer_id, item, quantity, price FROM r WHERE route IS NOT NULL
