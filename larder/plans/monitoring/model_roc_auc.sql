-- Both areas from the rank sum of the positive rows, with tied rows sharing their mean rank.
WITH ranked AS (
    SELECT model_version, label,
           (rank() OVER by_prediction + count(*) OVER by_prediction) / 2 AS prediction_rank,
           (rank() OVER by_probability + count(*) OVER by_probability) / 2 AS probability_rank
    FROM scoring_log
    WHERE label IS NOT NULL
    WINDOW by_prediction AS (PARTITION BY model_version ORDER BY prediction),
           by_probability AS (PARTITION BY model_version ORDER BY probability)
)
SELECT model_version, count(*) FILTER (label = 1) AS positives,
       count(*) FILTER (label = 0) AS negatives,
       (sum(label * prediction_rank) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc_prediction,
       (sum(label * probability_rank) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc_probability,
       CASE WHEN auc_prediction >= 0.85 THEN 'EXCELLENT' WHEN auc_prediction >= 0.75 THEN 'GOOD'
            WHEN auc_prediction >= 0.65 THEN 'FAIR'
            WHEN auc_prediction >= 0 THEN 'NEEDS IMPROVEMENT' END AS grade
FROM ranked
GROUP BY model_version
