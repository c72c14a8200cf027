-- Per run: the f1 of class 1 over rows with a prediction, repeats collapsed; 0/0 is 0.
WITH runs AS (
    SELECT DISTINCT ON (run_name, review_id) run_name, liked, predicted
    FROM holdout_predictions
    WHERE predicted IS NOT NULL
)
SELECT run_name, count(*) AS rows,
       CASE WHEN 2 * count_if(liked = 1 AND predicted = 1) + count_if(liked = 0 AND predicted = 1) + count_if(liked = 1 AND predicted = 0) = 0 THEN 0.0 ELSE 2.0 * count_if(liked = 1 AND predicted = 1) / (2 * count_if(liked = 1 AND predicted = 1) + count_if(liked = 0 AND predicted = 1) + count_if(liked = 1 AND predicted = 0)) END AS f1
FROM runs
GROUP BY run_name
