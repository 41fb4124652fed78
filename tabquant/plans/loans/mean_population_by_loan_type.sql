-- Mean population per loan type as stored, over rows with both present.
SELECT loan_type_name, avg(population) AS mean_population, count(*) AS n
FROM loan_records
WHERE population IS NOT NULL AND loan_type_name IS NOT NULL AND loan_type_name <> ''
GROUP BY loan_type_name
