-- uses: rfm_scores
SELECT dimension, score, count(*) AS customer_count
FROM (SELECT unnest(['R', 'F', 'M']) AS dimension, unnest([r_score, f_score, m_score]) AS score FROM rfm_scores)
GROUP BY dimension, score
