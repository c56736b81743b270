WITH c AS (SELECT floor((min(txn_id) + max(txn_id)) / 2) AS cut FROM db_transactions)
SELECT smbl AS symbol, CAST(sum(coalesce(shrs, 0)) AS BIGINT) AS total_shares, count(*) AS trade_count,
       CAST(coalesce(sum(shrs) FILTER (txn_id > cut), 0) AS BIGINT) AS new_shares,
       count(*) FILTER (txn_id > cut) AS new_trades
FROM db_transactions, c WHERE smbl IS NOT NULL AND txn_id IS NOT NULL GROUP BY smbl
