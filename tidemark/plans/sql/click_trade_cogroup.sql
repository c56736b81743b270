WITH c AS (SELECT DISTINCT * FROM page_clicks WHERE symbol IS NOT NULL AND ts IS NOT NULL),
t AS (SELECT DISTINCT * FROM trades WHERE symbol IS NOT NULL AND ts IS NOT NULL),
cb AS (SELECT symbol, epoch_us(ts) - (epoch_us(ts) % 3000000 + 3000000) % 3000000 AS b,
              list(struct_pack(seq := seq, ts := ts, page_link := page_link) ORDER BY seq) AS clicks
       FROM c GROUP BY ALL),
tb AS (SELECT symbol, epoch_us(ts) - (epoch_us(ts) % 3000000 + 3000000) % 3000000 AS b,
              list(struct_pack(seq := seq, ts := ts, shares := shares, share_price := share_price,
                               customer_id := customer_id, is_purchase := is_purchase) ORDER BY seq) AS trades
       FROM t GROUP BY ALL)
SELECT coalesce(cb.symbol, tb.symbol) AS symbol, make_timestamp(coalesce(cb.b, tb.b)) AS bucket_start,
       make_timestamp(coalesce(cb.b, tb.b) + 3000000) AS bucket_end,
       coalesce(cb.clicks, []) AS clicks, coalesce(tb.trades, []) AS trades
FROM cb FULL OUTER JOIN tb ON cb.symbol = tb.symbol AND cb.b = tb.b
