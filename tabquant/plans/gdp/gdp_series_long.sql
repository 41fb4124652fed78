-- Raw series on the positional time axis.
WITH timed AS (
  SELECT CAST(1950 + row_number() OVER (ORDER BY year) - 1 AS INTEGER) AS time, *
  FROM gdp_wide),
src AS (SELECT * EXCLUDE (x, year) FROM timed),
long AS (
  SELECT time, series, value
  FROM src UNPIVOT INCLUDE NULLS (value FOR series IN (COLUMNS(* EXCLUDE (time))))),
moments AS (SELECT series, avg(value) AS mean, stddev_samp(value) AS sd FROM long GROUP BY series)
SELECT time, series, value FROM long
