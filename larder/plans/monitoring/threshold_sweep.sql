-- Every labelled row checked against every cut-off.
WITH checked AS (
    SELECT *, probability > threshold_pct / 100 AS flagged
    FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM scoring_log)
    WHERE label IS NOT NULL
)
SELECT model_version, threshold_pct,
       count(*) FILTER (flagged AND label = 1) AS true_positives,
       count(*) FILTER (flagged AND label = 0) AS false_positives,
       count(*) FILTER (NOT flagged AND label = 1) AS false_negatives,
       count(*) FILTER (NOT flagged AND label = 0) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS positive_precision,
       true_positives / nullif(true_positives + false_negatives, 0) AS positive_recall
FROM checked
GROUP BY model_version, threshold_pct
