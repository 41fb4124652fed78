-- Per ticker and year: trading days and mean, high and low close over all rows.
SELECT symbol, CAST(year(dt) AS INTEGER) AS year, count(DISTINCT dt) AS n_days,
       avg(close) AS avg_close, max(close) AS max_close, min(close) AS min_close
FROM daily_quotes
GROUP BY symbol, CAST(year(dt) AS INTEGER)
