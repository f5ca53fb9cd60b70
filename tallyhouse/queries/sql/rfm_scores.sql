-- uses: gold_customer_analytics
SELECT customer_id, country, recency, frequency, monetary, r_score, f_score, m_score, rfm_score
FROM gold_customer_analytics
