-- Isotonic regression by its max-min formula: the greatest, over starts at or below a score,
-- of the least mean, over ends at or above it.
WITH counts AS (
  SELECT model, score, count(*) AS n, count(*) FILTER (label = 1) AS n_positive
  FROM predictions WHERE label IS NOT NULL AND score IS NOT NULL GROUP BY model, score),
sums AS (
  SELECT *, row_number() OVER w AS i, sum(n) OVER w AS upto, sum(n_positive) OVER w AS positive_upto
  FROM counts WINDOW w AS (PARTITION BY model ORDER BY score)),
least AS (
  SELECT b.model, b.i, min((b.positive_upto - a.positive_upto + a.n_positive) / (b.upto - a.upto + a.n))
           OVER (PARTITION BY a.model, a.i ORDER BY b.i DESC) AS mean
  FROM sums a JOIN sums b ON a.model = b.model AND a.i <= b.i),
fitted AS (SELECT model, i, max(mean) AS calibrated FROM least GROUP BY model, i)
SELECT s.model, score, n, n_positive, n_positive / n AS observed_rate, calibrated
FROM sums s JOIN fitted f ON f.model = s.model AND f.i = s.i
