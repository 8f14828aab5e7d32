-- Predictions per true label.
SELECT model_version, class AS label,
       count(*) FILTER (outcome = class AND prediction = 0) AS predicted_0,
       count(*) FILTER (outcome = class AND prediction = 1) AS predicted_1,
       predicted_0 + predicted_1 AS label_rows, 100 * predicted_0 / count(*) AS predicted_0_pct,
       100 * predicted_1 / count(*) AS predicted_1_pct, 100 * label_rows / count(*) AS label_pct
FROM (
    SELECT model_version, label AS outcome, prediction, unnest([0, 1]) AS class
    FROM scoring_log WHERE label IS NOT NULL
)
GROUP BY model_version, class
