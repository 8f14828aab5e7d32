-- Each row counted in the seven windows that cover it.
SELECT model_version,
       to_timestamp((floor(epoch(scored_at) / 86400) - days_back) * 86400) AS window_start,
       count(*) AS scored_rows, avg(probability) AS avg_probability, count(label) AS labelled_rows,
       count(*) FILTER (prediction = label) / nullif(labelled_rows, 0) AS accuracy,
       CASE WHEN accuracy > 0.7 THEN 'GOOD' WHEN accuracy >= 0 THEN 'NEEDS TUNING' END AS gate
FROM (SELECT *, unnest(range(7)) AS days_back FROM scoring_log)
GROUP BY model_version, window_start
