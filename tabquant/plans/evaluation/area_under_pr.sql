-- Trapezoid area under the precision-recall curve, anchored at the first precision.
WITH scores AS (
  SELECT model, score AS threshold,
         count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
  FROM predictions WHERE label IS NOT NULL AND score IS NOT NULL GROUP BY model, score),
curve AS (
  SELECT model, threshold, pos, neg,
         CAST(sum(pos) OVER w AS BIGINT) AS tp, CAST(sum(neg) OVER w AS BIGINT) AS fp,
         CAST(sum(pos) OVER (PARTITION BY model) AS BIGINT) AS positives,
         CAST(sum(neg) OVER (PARTITION BY model) AS BIGINT) AS negatives,
         CAST(row_number() OVER (PARTITION BY model ORDER BY threshold DESC) AS INTEGER) AS point_no,
         count(*) OVER (PARTITION BY model) AS k
  FROM scores
  WINDOW w AS (PARTITION BY model ORDER BY threshold DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
rates AS (
  SELECT *, CAST(tp AS DOUBLE) / (tp + fp) AS precision,
         CASE WHEN positives = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / positives END AS recall,
         CASE WHEN negatives = 0 THEN 0.0 ELSE CAST(fp AS DOUBLE) / negatives END AS fpr,
         CASE WHEN tp - pos + fp - neg = 0 THEN NULL
              ELSE CAST(tp - pos AS DOUBLE) / (tp - pos + fp - neg) END AS prev_precision,
         CASE WHEN positives = 0 THEN 0.0 ELSE CAST(tp - pos AS DOUBLE) / positives END AS prev_recall,
         CASE WHEN negatives = 0 THEN 0.0 ELSE CAST(fp - neg AS DOUBLE) / negatives END AS prev_fpr
  FROM curve)
SELECT model, sum((recall - prev_recall) * (precision + CASE WHEN point_no = 1 THEN precision ELSE prev_precision END) / 2) AS area FROM rates GROUP BY model
