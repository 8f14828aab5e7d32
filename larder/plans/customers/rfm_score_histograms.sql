-- Customers per axis and score.
-- uses: rfm_scores
SELECT axis, score, count(*) AS customers
FROM (
    SELECT unnest(['recency', 'frequency', 'monetary']) AS axis,
           unnest([rfm_recency_score, rfm_frequency_score, rfm_monetary_score]) AS score
    FROM rfm_scores
)
GROUP BY axis, score
