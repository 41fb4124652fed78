-- Holding periods of a moving-average rule (20 over 50 quotes) on first loads.
WITH closes AS (
  SELECT symbol, dt, close FROM (
    SELECT symbol, dt, TRY_CAST(close AS DECIMAL(10,5)) AS close FROM daily_quotes
    QUALIFY row_number() OVER (PARTITION BY symbol, dt ORDER BY loaded_at) = 1)
  WHERE close > 0),
trend AS (
  SELECT *, row_number() OVER w AS i,
         row_number() OVER w >= 50
           AND sum(close) OVER (w ROWS 19 PRECEDING) * 5 > sum(close) OVER (w ROWS 49 PRECEDING) * 2 AS up
  FROM closes WINDOW w AS (PARTITION BY symbol ORDER BY dt)),
-- neighbouring rows of a period share the difference of their two numbers
periods AS (
  SELECT symbol, min(i) AS first_i, max(i) AS last_i
  FROM (SELECT symbol, i, i - row_number() OVER (PARTITION BY symbol ORDER BY i) AS period FROM trend WHERE up)
  GROUP BY symbol, period),
trades AS (
  SELECT p.symbol, b.dt AS buy_dt, b.close AS buy_close, s.dt AS sell_dt, s.close AS sell_close,
         CAST(b.close * 100000 AS HUGEINT) AS f, CAST(coalesce(s.close, e.close) * 100000 AS HUGEINT) AS l
  FROM periods p JOIN trend b ON b.symbol = p.symbol AND b.i = p.first_i
  JOIN trend e ON e.symbol = p.symbol AND e.i = p.last_i
  LEFT JOIN trend s ON s.symbol = p.symbol AND s.i = p.last_i + 1)
SELECT symbol, buy_dt, buy_close, sell_dt, sell_close,
       CAST(CAST(sign(l - f) * ((2 * abs(l - f) * 10000000 + f) // (2 * f)) AS DECIMAL(38,5)) / 100000 AS DECIMAL(18,5)) AS return_pct
FROM trades
