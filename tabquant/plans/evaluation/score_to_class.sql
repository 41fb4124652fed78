-- Class at cutoff 0.5; a score equal to the cutoff gives 1.
SELECT row_id, model, score,
       CASE WHEN score IS NULL THEN NULL WHEN score >= 0.5 THEN 1.0 ELSE 0.0 END::DOUBLE
         AS predicted_class
FROM predictions
