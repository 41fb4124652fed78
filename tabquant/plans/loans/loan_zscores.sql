-- Standardised measures against whole-table moments; NULL for NULL values or zero deviation.
WITH m AS (
  SELECT avg(population) AS mean_population, stddev_samp(population) AS sd_population,
         avg(minority_population) AS mean_minority_population, stddev_samp(minority_population) AS sd_minority_population,
         avg(hud_median_family_income) AS mean_hud_median_family_income, stddev_samp(hud_median_family_income) AS sd_hud_median_family_income
  FROM loan_records)
SELECT record_id,
       CASE WHEN sd_population > 0 THEN (population - mean_population) / sd_population END AS z_population,
       CASE WHEN sd_minority_population > 0 THEN (minority_population - mean_minority_population) / sd_minority_population END AS z_minority_population,
       CASE WHEN sd_hud_median_family_income > 0 THEN (hud_median_family_income - mean_hud_median_family_income) / sd_hud_median_family_income END AS z_hud_median_family_income
FROM loan_records CROSS JOIN m
