-- Per run: mean binary cross-entropy of scores clipped to [1e-7, 1 - 1e-7], NULL scores skipped.
WITH runs AS (
    SELECT DISTINCT ON (run_name, review_id) run_name, liked,
           least(greatest(score, 1e-7), 1 - 1e-7) AS p
    FROM holdout_predictions
    WHERE score IS NOT NULL
)
SELECT run_name, count(*) AS rows,
       -avg(liked * ln(p) + (1 - liked) * ln(1 - p)) AS log_loss
FROM runs
GROUP BY run_name
