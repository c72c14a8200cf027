-- Per run: the precision of class 1 over rows with a prediction, repeats collapsed; 0/0 is 0.
WITH runs AS (
    SELECT DISTINCT ON (run_name, review_id) run_name, liked, predicted
    FROM holdout_predictions
    WHERE predicted IS NOT NULL
)
SELECT run_name, count(*) AS rows,
       CASE WHEN count_if(predicted = 1) = 0 THEN 0.0 ELSE count_if(liked = 1 AND predicted = 1)::DOUBLE / count_if(predicted = 1) END AS precision
FROM runs
GROUP BY run_name
