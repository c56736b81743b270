WITH t AS (SELECT DISTINCT * FROM trades WHERE symbol IS NOT NULL),
l AS (
  SELECT *, row_number() OVER w AS k,
         lag(share_price, 1) OVER w AS p1, lag(share_price, 2) OVER w AS p2,
         lag(shares, 1) OVER w AS s1, lag(shares, 2) OVER w AS s2
  FROM t WINDOW w AS (PARTITION BY symbol ORDER BY seq)
),
a AS (
  SELECT *,
         CASE WHEN k >= 3 THEN CAST(printf('%.2f', ((p2 + p1) + share_price) / 3) AS DOUBLE) ELSE 0.0 END AS price_average,
         CASE WHEN k >= 3 THEN CAST(printf('%.2f', ((CAST(s2 AS DOUBLE) + s1) + shares) / 3) AS DOUBLE) ELSE 0.0 END AS volume_average
  FROM l
),
perf AS (
  SELECT *,
         CASE WHEN price_average <= 0 THEN 0.0 ELSE CAST(printf('%.2f', (share_price / price_average - 1) * 100) AS DOUBLE) END AS price_change_pct,
         CASE WHEN volume_average <= 0 THEN 0.0 ELSE CAST(printf('%.2f', (shares / volume_average - 1) * 100) AS DOUBLE) END AS volume_change_pct
  FROM a
),
latest AS (
  SELECT symbol, epoch_us(arrived) // 600000 AS tick, arg_max(perf, seq) AS r FROM perf GROUP BY symbol, tick
),
alerts AS (
  SELECT symbol, make_timestamp((tick + 1) * 600000) AS tick_end, r.seq AS seq, r.share_price AS share_price,
         r.shares AS shares, r.price_average AS price_average, r.price_change_pct AS price_change_pct,
         r.volume_average AS volume_average, r.volume_change_pct AS volume_change_pct, r.industry AS industry
  FROM latest WHERE abs(r.price_change_pct) >= 50 OR abs(r.volume_change_pct) >= 50
)
SELECT symbol, tick_end, seq, industry, price_change_pct, volume_change_pct,
       (SELECT arg_max(struct_pack(n := news), seq).n FROM industry_news n WHERE n.industry = alerts.industry AND n.ts <= alerts.tick_end) AS news
FROM alerts
