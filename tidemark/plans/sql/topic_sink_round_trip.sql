SELECT DISTINCT seq, symbol AS rec_key, symbol, sector, industry, shares, share_price, customer_id, is_purchase,
       date_trunc('second', ts) AS ts
FROM trades
