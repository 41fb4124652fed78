-- Returns from the first to the last close of a year, on first loads, ranked within the year.
WITH first_loads AS (
  SELECT symbol, dt, CAST(year(dt) AS INT) AS year, CAST(close AS DECIMAL(10,5)) AS close
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, dt ORDER BY loaded_at) AS rn FROM daily_quotes)
  WHERE rn = 1 AND close IS NOT NULL),
ends AS (
  SELECT symbol, year, min(dt) AS first_dt, max(dt) AS last_dt, arg_min(close, dt) AS first_close,
         arg_max(close, dt) AS last_close
  FROM first_loads GROUP BY symbol, year),
-- whole hundred-thousandths: twice the scaled quotient, plus one, halved, rounds halves away from zero
scaled AS (
  SELECT *, CAST(first_close * 100000 AS HUGEINT) AS f, CAST(last_close * 100000 AS HUGEINT) AS l FROM ends),
told AS (
  SELECT *, CASE WHEN f <> 0 THEN CAST(sign(l - f) * sign(f) * ((2 * abs(l - f) * 10000000 + abs(f)) // (2 * abs(f)))
                                       AS DECIMAL(38,5)) / 100000 END AS pct
  FROM scaled)
SELECT symbol, year, first_dt, last_dt, first_close, last_close, CAST(pct AS DECIMAL(18,5)) AS return_pct,
       CAST(CASE WHEN pct IS NOT NULL THEN rank() OVER (PARTITION BY year ORDER BY pct DESC NULLS LAST) END AS INT) AS rank_no
FROM told
