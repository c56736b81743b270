WITH t AS (SELECT DISTINCT seq, regexp_replace(card_number, '[^0-9]', '', 'g') AS card, store_id, ts FROM purchases),
o AS (
  SELECT *, lag(seq) OVER w AS previous_seq, lag(store_id) OVER w AS previous_store_id, lag(ts) OVER w AS previous_ts
  FROM t WHERE length(card) = 16 AND ts IS NOT NULL AND store_id IS NOT NULL
  WINDOW w AS (PARTITION BY card ORDER BY ts, seq)
)
SELECT seq, 'xxxx-xxxx-xxxx-' || right(card, 4) AS card_number, store_id, ts AS purchase_ts, previous_seq,
       previous_store_id, previous_ts
FROM o WHERE store_id <> previous_store_id AND ts - previous_ts <= INTERVAL 20 MINUTE
