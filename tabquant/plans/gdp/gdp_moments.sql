-- Count, mean and sample deviation of each series.
WITH src AS (SELECT * EXCLUDE (x) FROM gdp_wide),
long AS (
  SELECT year, series, value
  FROM src UNPIVOT INCLUDE NULLS (value FOR series IN (COLUMNS(* EXCLUDE (year)))))
SELECT series, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS sd
FROM long GROUP BY series
