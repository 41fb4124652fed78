-- Closed-form multinomial naive Bayes with smoothing 1 on every complete row.
WITH points AS (
  SELECT applicant_id, CAST(admit AS DOUBLE) AS label, CAST(gre AS DOUBLE) AS gre, gpa,
         CAST(rank AS DOUBLE) AS rank,
         CAST(concat('0x', substr(md5(concat('17:', CAST(applicant_id AS VARCHAR))), 1, 8)) AS BIGINT)
           % 10000 < 7000 AS is_train
  FROM admissions WHERE gre IS NOT NULL AND gpa IS NOT NULL),
classes AS (
  SELECT label, count(*) AS n_c, sum(gre) AS s_gre, sum(gpa) AS s_gpa, sum(rank) AS s_rank
  FROM points GROUP BY label),
total AS (SELECT sum(n_c) AS n FROM classes),
params AS (
  SELECT label,
         ln((n_c + 1.0) / (n + 2.0)) AS prior,
         ln((s_gre + 1.0) / (s_gre + s_gpa + s_rank + 3.0)) AS t_gre,
         ln((s_gpa + 1.0) / (s_gre + s_gpa + s_rank + 3.0)) AS t_gpa,
         ln((s_rank + 1.0) / (s_gre + s_gpa + s_rank + 3.0)) AS t_rank
  FROM classes CROSS JOIN total),
p0 AS (SELECT * FROM params WHERE label = 0),
p1 AS (SELECT * FROM params WHERE label = 1)
SELECT label AS class, 'prior' AS term, prior AS log_value FROM params
UNION ALL SELECT label, 'gre', t_gre FROM params
UNION ALL SELECT label, 'gpa', t_gpa FROM params
UNION ALL SELECT label, 'rank', t_rank FROM params
