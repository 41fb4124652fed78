-- Class-size-weighted precision, recall and F1.
WITH counts AS (
  SELECT model, count(*) AS n,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy,
         avg(CASE WHEN prediction <> label THEN 1.0 ELSE 0.0 END)::DOUBLE AS error_rate
  FROM predictions WHERE label IS NOT NULL GROUP BY model),
per_class AS (
  SELECT model, n, tn AS correct, tn + fn AS predicted, tn + fp AS actual FROM counts
  UNION ALL
  SELECT model, n, tp, tp + fp, tp + fn FROM counts),
scored AS (
  SELECT model, n, actual,
         CASE WHEN predicted = 0 THEN 0.0 ELSE CAST(correct AS DOUBLE) / predicted END AS p,
         CASE WHEN actual = 0 THEN 0.0 ELSE CAST(correct AS DOUBLE) / actual END AS r
  FROM per_class)
SELECT s.model,
       sum(CAST(actual AS DOUBLE) / s.n * p) AS weighted_precision,
       sum(CAST(actual AS DOUBLE) / s.n * r) AS weighted_recall,
       sum(CAST(actual AS DOUBLE) / s.n * CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END)
         AS weighted_f1,
       any_value(c.accuracy) AS accuracy
FROM scored s JOIN counts c ON s.model = c.model
GROUP BY s.model
