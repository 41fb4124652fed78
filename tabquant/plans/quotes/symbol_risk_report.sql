-- Yearly volatility, beta and greatest fall of every symbol, on first loads.
WITH closes AS (
  SELECT symbol, dt, CAST(close AS DOUBLE) AS close FROM (
    SELECT symbol, dt, TRY_CAST(close AS DECIMAL(10,5)) AS close FROM daily_quotes
    QUALIFY row_number() OVER (PARTITION BY symbol, dt ORDER BY loaded_at) = 1)
  WHERE close > 0),
returns AS (
  SELECT *, year(dt) AS year, close / lag(close) OVER (PARTITION BY symbol ORDER BY dt) - 1 AS r FROM closes),
market AS (SELECT dt, avg(r) AS m FROM returns GROUP BY dt),
falls AS (
  SELECT a.symbol, year(a.dt) AS year, max((a.close - b.close) / a.close * 100) AS fall
  FROM closes a JOIN closes b ON a.symbol = b.symbol AND year(a.dt) = year(b.dt) AND a.dt <= b.dt GROUP BY ALL)
SELECT r.symbol, CAST(r.year AS INT) AS year, count(r) AS n_returns, stddev_samp(r) AS volatility,
       CASE WHEN max(m) - min(m) > 1e-12 THEN covar_samp(r, m) / var_samp(m) END AS beta, any_value(fall) AS max_fall_pct
FROM returns r JOIN market USING (dt) JOIN falls f ON f.symbol = r.symbol AND f.year = r.year
WHERE r IS NOT NULL GROUP BY r.symbol, r.year
