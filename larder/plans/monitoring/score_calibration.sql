-- Mean score and share of reorders in each tenth of the probability range.
SELECT model_version, least(floor(10 * probability), 9)::INT AS score_bin,
       count(*) AS labelled_rows, avg(probability) AS avg_probability, avg(label) AS positive_rate
FROM scoring_log
WHERE label IS NOT NULL
GROUP BY ALL
