-- Positional yearly index from 1950.
SELECT year, CAST(1950 + row_number() OVER (ORDER BY year) - 1 AS DOUBLE) AS time FROM gdp_wide
