-- Seeded draw on the applicant id: the first 32 bits of md5('17:<id>') modulo 10000.
WITH points AS (
  SELECT applicant_id, CAST(admit AS DOUBLE) AS label, CAST(gre AS DOUBLE) AS gre, gpa,
         CAST(rank AS DOUBLE) AS rank,
         CAST(concat('0x', substr(md5(concat('17:', CAST(applicant_id AS VARCHAR))), 1, 8)) AS BIGINT)
           % 10000 < 7000 AS is_train
  FROM admissions WHERE gre IS NOT NULL AND gpa IS NOT NULL)
SELECT applicant_id, is_train FROM points
