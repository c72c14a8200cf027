-- Per run: the accuracy of class 1 over rows with a prediction, repeats collapsed; 0/0 is 0.
WITH runs AS (
    SELECT DISTINCT ON (run_name, review_id) run_name, liked, predicted
    FROM holdout_predictions
    WHERE predicted IS NOT NULL
)
SELECT run_name, count(*) AS rows,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE (count_if(liked = predicted))::DOUBLE / count(*) END AS accuracy
FROM runs
GROUP BY run_name
