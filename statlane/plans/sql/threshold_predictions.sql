-- Class 1 strictly above a cut of 0.5, per scored (run, review).
SELECT DISTINCT ON (run_name, review_id)
       run_name, review_id, score, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS label
FROM holdout_predictions
WHERE score IS NOT NULL
