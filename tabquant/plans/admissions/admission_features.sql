-- Labelled points with the raw feature vector [gre, gpa, rank].
SELECT applicant_id, CAST(admit AS DOUBLE) AS label,
       [CAST(gre AS DOUBLE), gpa, CAST(rank AS DOUBLE)] AS features
FROM admissions WHERE gre IS NOT NULL AND gpa IS NOT NULL
