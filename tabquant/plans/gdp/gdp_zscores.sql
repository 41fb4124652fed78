-- Each series standardised on its own non-NULL values.
WITH src AS (SELECT * EXCLUDE (x) FROM gdp_wide),
long AS (
  SELECT year, series, value
  FROM src UNPIVOT INCLUDE NULLS (value FOR series IN (COLUMNS(* EXCLUDE (year))))),
moments AS (SELECT series, avg(value) AS mean, stddev_samp(value) AS sd FROM long GROUP BY series)
SELECT l.year, l.series, CASE WHEN m.sd > 0 THEN (l.value - m.mean) / m.sd END AS z
FROM long l JOIN moments m ON l.series = m.series
