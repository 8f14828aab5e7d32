-- Five metrics of the two models.
-- uses: model_roc_auc, classification_metrics
WITH measured AS (
    SELECT version,
           unnest(['auc', 'accuracy', 'weighted_precision', 'weighted_recall', 'weighted_f1'])
               AS metric,
           unnest([auc_prediction, accuracy, weighted_precision, weighted_recall, weighted_f1])
               AS value
    FROM (VALUES ('v1'), ('v2')) compared (version)
    LEFT JOIN (model_roc_auc JOIN classification_metrics USING (model_version))
      ON model_version = version
)
SELECT metric, max(value) FILTER (version = 'v1') AS v1_value,
       max(value) FILTER (version = 'v2') AS v2_value, v2_value - v1_value AS difference
FROM measured
GROUP BY metric
