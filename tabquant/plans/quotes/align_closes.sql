-- Closes of the three default tickers on the dates all three traded.
WITH per_symbol AS (
  SELECT symbol, max(dt) AS last_dt, count(*) AS n_rows FROM daily_quotes GROUP BY symbol),
picks AS (
  SELECT symbol, row_number() OVER (ORDER BY last_dt DESC, n_rows DESC, symbol) AS k FROM per_symbol),
chosen AS (
  SELECT max(CASE WHEN k = 1 THEN symbol END) AS s1, max(CASE WHEN k = 2 THEN symbol END) AS s2,
         max(CASE WHEN k = 3 THEN symbol END) AS s3 FROM picks),
aligned AS (
  SELECT a.dt, a.close AS close_1, b.close AS close_2, c.close AS close_3
  FROM daily_quotes a JOIN daily_quotes b ON a.dt = b.dt JOIN daily_quotes c ON a.dt = c.dt
  CROSS JOIN chosen
  WHERE a.symbol = chosen.s1 AND b.symbol = chosen.s2 AND c.symbol = chosen.s3)
SELECT dt, close_1, close_2, close_3 FROM aligned
