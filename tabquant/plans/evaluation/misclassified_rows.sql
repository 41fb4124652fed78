-- Labelled rows whose prediction differs from the label.
SELECT row_id, model, label, score, prediction FROM predictions
WHERE label IS NOT NULL AND prediction <> label
