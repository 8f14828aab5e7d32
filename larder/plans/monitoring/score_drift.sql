-- Each week's score distribution against the model's first week.
WITH binned AS (
    SELECT *, date_trunc('week', make_timestamp(epoch_us(scored_at)))::DATE AS week_start,
           unnest(range(10)) AS bin
    FROM scoring_log
), shares AS (
    SELECT model_version, week_start, bin, count(*) AS n, avg(probability) AS mean,
           avg((probability - label) ** 2) AS brier,
           (count(*) FILTER (least(floor(10 * probability), 9) = bin) + 1) / (count(*) + 10) AS a
    FROM binned GROUP BY model_version, week_start, bin
)
SELECT model_version, week_start, max(n) AS scored_rows, max(mean) AS avg_probability,
       max(brier) AS brier_score, sum((a - b) * ln(a / b)) AS stability_index
FROM (
    SELECT *, first_value(a) OVER (PARTITION BY model_version, bin ORDER BY week_start) AS b
    FROM shares
)
GROUP BY model_version, week_start
