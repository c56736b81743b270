WITH c AS (SELECT DISTINCT * FROM page_clicks WHERE symbol IS NOT NULL),
t AS (SELECT DISTINCT * FROM trades WHERE symbol IS NOT NULL)
SELECT 'click' AS source, seq, symbol, struct_pack(ts := ts, page_link := page_link) AS click, NULL AS trade FROM c
UNION ALL
SELECT 'trade' AS source, seq, symbol, NULL AS click,
       struct_pack(ts := ts, shares := shares, share_price := share_price, customer_id := customer_id,
                   is_purchase := is_purchase) AS trade
FROM t
