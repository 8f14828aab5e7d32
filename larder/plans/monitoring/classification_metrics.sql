-- Per-class precision, recall and F1, weighted by each class's share of the labels.
WITH classes AS (
    SELECT model_version, count(*) FILTER (label = class) AS labelled,
           count(*) FILTER (label = class AND prediction = class) AS correct,
           coalesce(correct / nullif(count(*) FILTER (prediction = class), 0), 0) AS p,
           coalesce(correct / nullif(labelled, 0), 0) AS r
    FROM (SELECT *, unnest([0, 1]) AS class FROM scoring_log WHERE label IS NOT NULL)
    GROUP BY model_version, class
)
SELECT model_version, sum(labelled)::BIGINT AS labelled_rows,
       sum(correct) / labelled_rows AS accuracy,
       sum(labelled * p) / labelled_rows AS weighted_precision,
       sum(labelled * r) / labelled_rows AS weighted_recall,
       sum(labelled * coalesce(2 * p * r / nullif(p + r, 0), 0)) / labelled_rows AS weighted_f1,
       if(accuracy > 0.7, 'GOOD', 'NEEDS TUNING') AS gate
FROM classes
GROUP BY model_version
