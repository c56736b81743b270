SELECT smbl AS symbol, CAST(sum(coalesce(shrs, 0)) AS BIGINT) AS total_shares, count(*) AS trade_count
FROM db_transactions WHERE smbl IS NOT NULL GROUP BY smbl
