-- uses: gold_customer_analytics segment_codes
SELECT customer_id, country, recency, frequency, monetary, r_score, 6 - c.f_score AS f_score, 6 - c.m_score AS m_score,
    turned AS rfm_score, coalesce(segment, 'Others') AS customer_segment, c.customer_segment AS default_segment
FROM (SELECT *, format('{}{}{}', r_score, 6 - f_score, 6 - m_score) AS turned FROM gold_customer_analytics) AS c
LEFT JOIN segment_codes ON segment_codes.rfm_score = turned
