-- Share of labelled rows predicted right, per model.
WITH counts AS (
  SELECT model, count(*) AS n,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy,
         avg(CASE WHEN prediction <> label THEN 1.0 ELSE 0.0 END)::DOUBLE AS error_rate
  FROM predictions WHERE label IS NOT NULL GROUP BY model)
SELECT model, n, accuracy FROM counts
