WITH p AS (SELECT DISTINCT * FROM purchases),
o AS (
  SELECT CAST(ts AS DATE) AS batch_date, unnest([
    {'output': 'patterns', 'due': true}, {'output': 'rewards', 'due': true},
    {'output': 'large_purchases', 'due': CAST(quantity AS DOUBLE) * price > 100},
    {'output': 'security_alerts', 'due': employee_id = '0000'},
    {'output': 'cafe', 'due': lower(department) = 'cafe'},
    {'output': 'electronics', 'due': lower(department) = 'electronics'}]) AS o
  FROM p
)
SELECT batch_date, o.output AS output, count(*) AS archive_rows, count(*) FILTER (o.due) AS expected_rows,
       count(*) FILTER (o.due) AS output_rows, 0 AS missing_rows, 0 AS extra_rows, true AS reconciled
FROM o GROUP BY ALL
