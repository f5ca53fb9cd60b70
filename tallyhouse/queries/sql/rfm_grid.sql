-- uses: customer_cents
SELECT r_score, f_score, m_score, count(*) AS customer_count,
    (2 * sum(cents) + count(*)) // (2 * count(*)) / 100 AS avg_spending,
    format('R:{} F:{} M:{}', r_score, f_score, m_score) AS rfm_label
FROM customer_cents GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
