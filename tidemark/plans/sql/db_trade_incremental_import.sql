SELECT txn_id, smbl AS rec_key, smbl AS symbol, sctr AS sector, indsty AS industry, shrs AS shares,
       shrprc AS share_price, cstmrid AS customer_id, false AS is_purchase,
       strftime(txnts, '%Y-%m-%dT%H:%M:%S.') || lpad(CAST((microsecond(txnts) % 1000000) // 1000 AS VARCHAR), 3, '0') || '+0000'
         AS transaction_ts
FROM db_transactions
