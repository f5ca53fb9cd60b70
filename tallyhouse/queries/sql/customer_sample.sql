-- uses: gold_customer_analytics
SELECT customer_id, country, recency, frequency, monetary, r_score, f_score, m_score, rfm_score, customer_segment
FROM gold_customer_analytics ORDER BY customer_id, country NULLS LAST LIMIT 10
