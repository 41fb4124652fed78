-- Runs of sessions without a quote, from every listed pair of symbol and session.
WITH days AS (SELECT DISTINCT symbol, dt FROM daily_quotes),
spans AS (SELECT symbol, min(dt) AS first_dt, max(dt) AS last_dt FROM days GROUP BY symbol),
listed AS (
  SELECT c.dt, s.symbol, d.dt IS NOT NULL AS quoted
  FROM (SELECT DISTINCT dt FROM days) c JOIN spans s ON c.dt BETWEEN first_dt AND last_dt
  LEFT JOIN days d ON d.symbol = s.symbol AND d.dt = c.dt),
sessions AS (SELECT dt FROM listed GROUP BY dt HAVING 2 * count(*) FILTER (quoted) >= count(*)),
numbered AS (
  SELECT symbol, dt, quoted, row_number() OVER (PARTITION BY symbol ORDER BY dt) AS i
  FROM listed WHERE dt IN (SELECT dt FROM sessions)),
missing AS (
  SELECT symbol, dt, i - row_number() OVER (PARTITION BY symbol ORDER BY dt) AS gap FROM numbered WHERE NOT quoted)
SELECT symbol, min(dt) AS first_missing, max(dt) AS last_missing, count(*) AS n_sessions FROM missing GROUP BY symbol, gap
