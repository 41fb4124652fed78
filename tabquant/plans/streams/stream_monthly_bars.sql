-- Monthly bars of the first load of every (symbol, dt).
WITH first_loads AS (
  SELECT *, CAST(date_trunc('month', dt) AS DATE) AS month FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, dt ORDER BY loaded_at) AS rn FROM daily_quotes
    WHERE symbol IS NOT NULL AND dt IS NOT NULL)
  WHERE rn = 1)
SELECT symbol, month, count(*) AS n_days,
       arg_min(open, dt) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, dt) FILTER (close IS NOT NULL) AS close, CAST(sum(volume) AS BIGINT) AS volume
FROM first_loads GROUP BY symbol, month
