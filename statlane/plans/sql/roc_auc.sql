-- Per run: share of (positive, negative) pairs where the positive scores higher, ties one half.
WITH runs AS (
    SELECT DISTINCT ON (run_name, review_id) run_name, liked, score
    FROM holdout_predictions
    WHERE score IS NOT NULL
),
levels AS (
    SELECT run_name, score, count_if(liked = 1) AS pos, count_if(liked = 0) AS neg
    FROM runs GROUP BY run_name, score
),
ranked AS (
    SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_name ORDER BY score
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
    FROM levels
)
SELECT run_name, (sum(pos) + sum(neg))::BIGINT AS rows,
       CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
            ELSE sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM ranked
GROUP BY run_name
