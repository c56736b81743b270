WITH t AS (SELECT DISTINCT seq, symbol, arrived FROM trades),
c AS (SELECT *, max(arrived) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS clock FROM t),
n AS (
  SELECT symbol, seq, clock, lead(clock) OVER (PARTITION BY symbol ORDER BY seq) AS next_clock, (SELECT max(arrived) FROM t) AS final
  FROM c WHERE symbol IS NOT NULL
)
SELECT symbol, seq AS last_seq, clock AS silent_since, clock + INTERVAL 30 MINUTE AS alert_at, next_clock AS resumed_at
FROM n WHERE coalesce(next_clock, final) - clock > INTERVAL 30 MINUTE
