-- Means per applicant ethnicity over rows holding the key and both measures.
SELECT applicant_ethnicity_name, avg(minority_population) AS mean_minority_population,
       avg(hud_median_family_income) AS mean_hud_median_family_income, count(*) AS n
FROM loan_records
WHERE applicant_ethnicity_name IS NOT NULL AND applicant_ethnicity_name <> ''
  AND minority_population IS NOT NULL AND hud_median_family_income IS NOT NULL
GROUP BY applicant_ethnicity_name
