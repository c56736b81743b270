WITH c AS (SELECT DISTINCT seq, symbol, epoch_us(ts) AS t FROM page_clicks WHERE symbol IS NOT NULL AND ts IS NOT NULL),
d AS (SELECT DISTINCT seq, symbol, epoch_us(ts) AS t FROM trades WHERE symbol IS NOT NULL AND ts IS NOT NULL),
p AS (SELECT min(t) AS lo, max(t) AS hi FROM d),
-- Clicks whose windows overlap or touch form one covered stretch.
s AS (SELECT symbol, t, CASE WHEN t - lag(t) OVER (PARTITION BY symbol ORDER BY t) <= 60000000 THEN 0 ELSE 1 END AS fresh FROM c),
g AS (SELECT symbol, t, sum(fresh) OVER (PARTITION BY symbol ORDER BY t RANGE UNBOUNDED PRECEDING) AS stretch FROM s),
v AS (SELECT symbol, stretch, greatest(min(t), min(lo)) AS a, least(max(t) + 60000000, min(hi)) AS b FROM g, p GROUP BY symbol, stretch),
covered AS (SELECT symbol, sum(greatest(b - a, 0)) AS us FROM v GROUP BY symbol),
n AS (SELECT symbol, count(*) AS clicks FROM c GROUP BY symbol),
f AS (SELECT d.symbol, d.t - c.t AS delay FROM d ASOF LEFT JOIN (SELECT DISTINCT symbol, t FROM c) c ON d.symbol = c.symbol AND d.t >= c.t),
r AS (
  SELECT symbol, count(*) AS trades, count(*) FILTER (delay <= 60000000) AS trades_after_click,
         avg(delay) FILTER (delay <= 60000000) / 1e6 AS average_delay_s
  FROM f GROUP BY symbol
),
q AS (
  SELECT symbol, coalesce(clicks, 0) AS clicks, trades, trades_after_click, average_delay_s,
         CAST(coalesce(us, 0) AS DOUBLE) / nullif(hi - lo, 0) AS covered_share
  FROM r LEFT JOIN n USING (symbol) LEFT JOIN covered USING (symbol), p
)
SELECT *, trades_after_click / trades / nullif(covered_share, 0) AS lift FROM q
