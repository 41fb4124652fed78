-- Count, mean and sample deviation of each measure column.
SELECT 'population' AS column_name, count(population) AS n, avg(population) AS mean, stddev_samp(population) AS sd FROM loan_records
UNION ALL
SELECT 'minority_population' AS column_name, count(minority_population) AS n, avg(minority_population) AS mean, stddev_samp(minority_population) AS sd FROM loan_records
UNION ALL
SELECT 'tract_to_msamd_income' AS column_name, count(tract_to_msamd_income) AS n, avg(tract_to_msamd_income) AS mean, stddev_samp(tract_to_msamd_income) AS sd FROM loan_records
UNION ALL
SELECT 'number_of_owner_occupied_units' AS column_name, count(number_of_owner_occupied_units) AS n, avg(number_of_owner_occupied_units) AS mean, stddev_samp(number_of_owner_occupied_units) AS sd FROM loan_records
UNION ALL
SELECT 'hud_median_family_income' AS column_name, count(hud_median_family_income) AS n, avg(hud_median_family_income) AS mean, stddev_samp(hud_median_family_income) AS sd FROM loan_records
UNION ALL
SELECT 'number_of_1_to_4_family_units' AS column_name, count(number_of_1_to_4_family_units) AS n, avg(number_of_1_to_4_family_units) AS mean, stddev_samp(number_of_1_to_4_family_units) AS sd FROM loan_records
UNION ALL
SELECT 'applicant_income_000s' AS column_name, count(applicant_income_000s) AS n, avg(applicant_income_000s) AS mean, stddev_samp(applicant_income_000s) AS sd FROM loan_records
UNION ALL
SELECT 'loan_amount_000s' AS column_name, count(loan_amount_000s) AS n, avg(loan_amount_000s) AS mean, stddev_samp(loan_amount_000s) AS sd FROM loan_records
UNION ALL
SELECT 'rate_spread' AS column_name, count(rate_spread) AS n, avg(rate_spread) AS mean, stddev_samp(rate_spread) AS sd FROM loan_records
