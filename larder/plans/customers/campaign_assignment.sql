-- Each customer with their segment's plan.
-- uses: rfm_scores
SELECT user_id, s.rfm_segment, p.rfm_segment IS NOT NULL AS has_playbook, priority, actions, kpis
FROM rfm_scores s LEFT JOIN segment_playbook p ON p.rfm_segment = s.rfm_segment
