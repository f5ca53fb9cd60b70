-- uses: rfm_scores
SELECT customer_id, country, monetary, rfm_score,
    coalesce(arg_min(segment_name, rule_id), 'Others') AS customer_segment, min(rule_id) AS rule_id
FROM rfm_scores LEFT JOIN segment_rules ON score_code = rfm_score AND segment_name IS NOT NULL
GROUP BY customer_id, country, monetary, rfm_score
