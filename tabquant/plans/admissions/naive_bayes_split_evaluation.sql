-- One row of held-out quality; curve areas use the 0/1 predictions as scores.
WITH points AS (
  SELECT applicant_id, CAST(admit AS DOUBLE) AS label, CAST(gre AS DOUBLE) AS gre, gpa,
         CAST(rank AS DOUBLE) AS rank,
         CAST(concat('0x', substr(md5(concat('17:', CAST(applicant_id AS VARCHAR))), 1, 8)) AS BIGINT)
           % 10000 < 7000 AS is_train
  FROM admissions WHERE gre IS NOT NULL AND gpa IS NOT NULL),
train AS (SELECT * FROM points WHERE is_train),
classes AS (
  SELECT label, count(*) AS n_c, sum(gre) AS s_gre, sum(gpa) AS s_gpa, sum(rank) AS s_rank
  FROM train GROUP BY label),
total AS (SELECT sum(n_c) AS n FROM classes),
params AS (
  SELECT label,
         ln((n_c + 1.0) / (n + 2.0)) AS prior,
         ln((s_gre + 1.0) / (s_gre + s_gpa + s_rank + 3.0)) AS t_gre,
         ln((s_gpa + 1.0) / (s_gre + s_gpa + s_rank + 3.0)) AS t_gpa,
         ln((s_rank + 1.0) / (s_gre + s_gpa + s_rank + 3.0)) AS t_rank
  FROM classes CROSS JOIN total),
p0 AS (SELECT * FROM params WHERE label = 0),
p1 AS (SELECT * FROM params WHERE label = 1),
scored AS (
  SELECT x.applicant_id, x.label,
         CASE WHEN (p1.prior + x.gre * p1.t_gre + x.gpa * p1.t_gpa + x.rank * p1.t_rank)
       - (p0.prior + x.gre * p0.t_gre + x.gpa * p0.t_gpa + x.rank * p0.t_rank) > 0 THEN 1.0 ELSE 0.0 END::DOUBLE AS prediction
  FROM points x, p0, p1 WHERE NOT x.is_train),
counts AS (
  SELECT count(*) AS test_rows,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
  FROM scored),
thresholds AS (
  SELECT prediction AS threshold,
         count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
  FROM scored GROUP BY prediction),
curve AS (
  SELECT threshold, pos, neg,
         sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER () AS positives, sum(neg) OVER () AS negatives,
         row_number() OVER (ORDER BY threshold DESC) AS point_no, count(*) OVER () AS k
  FROM thresholds
  WINDOW w AS (ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
rates AS (
  SELECT *, CAST(tp AS DOUBLE) / (tp + fp) AS precision,
         CASE WHEN positives = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / positives END AS recall,
         CASE WHEN negatives = 0 THEN 0.0 ELSE CAST(fp AS DOUBLE) / negatives END AS fpr,
         CASE WHEN tp - pos + fp - neg = 0 THEN NULL
              ELSE CAST(tp - pos AS DOUBLE) / (tp - pos + fp - neg) END AS prev_precision,
         CASE WHEN positives = 0 THEN 0.0 ELSE CAST(tp - pos AS DOUBLE) / positives END AS prev_recall,
         CASE WHEN negatives = 0 THEN 0.0 ELSE CAST(fp - neg AS DOUBLE) / negatives END AS prev_fpr
  FROM curve),
areas AS (
  SELECT sum((fpr - prev_fpr) * (recall + prev_recall) / 2
             + CASE WHEN point_no = k
                    THEN (1 - CASE WHEN negatives > 0 THEN 1.0 ELSE 0.0 END)
                         * (CASE WHEN positives > 0 THEN 1.0 ELSE 0.0 END + 1) / 2
                    ELSE 0.0 END) AS auc_roc,
         sum((recall - prev_recall)
             * (precision + CASE WHEN point_no = 1 THEN precision ELSE prev_precision END) / 2) AS auc_pr
  FROM rates)
SELECT (SELECT count(*) FROM train) AS train_rows, test_rows,
       CAST(tp + tn AS DOUBLE) / test_rows AS accuracy, tp, fp, tn, fn, auc_roc, auc_pr
FROM counts CROSS JOIN areas
