-- Exact percentage change: prices scaled to integers, rounded half-up with integer division.
WITH prices AS (
  SELECT symbol, dt, loaded_at, CAST(open AS DECIMAL(10,5)) AS open,
         CAST(close AS DECIMAL(10,5)) AS close FROM daily_quotes),
scaled AS (
  SELECT *, CAST(open * 100000 AS BIGINT) AS o, CAST(close * 100000 AS BIGINT) AS c FROM prices),
changes AS (
  SELECT symbol, dt, loaded_at, open, close,
         CAST(CAST(sign(o) * ((20000000 * abs(o - c) + abs(o)) // (2 * abs(o))) AS DECIMAL(18,0))
              * 0.00001 AS DECIMAL(18,5)) AS pct_change
  FROM scaled WHERE o <> 0
  UNION ALL
  SELECT symbol, dt, loaded_at, open, close, CAST(NULL AS DECIMAL(18,5)) FROM scaled
  WHERE o = 0 OR o IS NULL)
SELECT symbol, dt, CAST(loaded_at AS TIMESTAMP) AS loaded_at, open, close, pct_change
FROM changes
