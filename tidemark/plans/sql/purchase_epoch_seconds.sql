WITH p AS (SELECT DISTINCT * FROM purchases)
SELECT seq, ts AS purchase_ts,
       CAST(floor(epoch_us(timezone('America/Los_Angeles', ts)) / 1000000) AS BIGINT) AS epoch_seconds
FROM p
