-- Per run, rows for every (true, predicted) class pair over the run's classes, zeros included.
WITH runs AS (
    SELECT DISTINCT ON (run_name, review_id) run_name, liked, predicted
    FROM holdout_predictions
    WHERE predicted IS NOT NULL
),
classes AS (
    SELECT run_name, liked AS c FROM runs
    UNION
    SELECT run_name, predicted AS c FROM runs
),
cells AS (
    SELECT run_name, liked, predicted, count(*) AS rows FROM runs GROUP BY ALL
)
SELECT a.run_name, a.c AS liked, b.c AS predicted, coalesce(cells.rows, 0) AS rows
FROM classes a
JOIN classes b ON a.run_name = b.run_name
LEFT JOIN cells ON cells.run_name = a.run_name AND cells.liked = a.c AND cells.predicted = b.c
