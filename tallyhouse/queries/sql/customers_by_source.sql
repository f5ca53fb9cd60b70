-- uses: metrics_by_source segment_codes
SELECT scored.*, coalesce(segment, 'Others') AS customer_segment
FROM (
    SELECT *,
        (6 - ntile(5) OVER (PARTITION BY source ORDER BY recency, customer_id, country NULLS LAST))::INTEGER
            AS r_score,
        ntile(5) OVER (PARTITION BY source ORDER BY frequency DESC, customer_id, country NULLS LAST)::INTEGER
            AS f_score,
        ntile(5) OVER (PARTITION BY source ORDER BY monetary DESC, customer_id, country NULLS LAST)::INTEGER
            AS m_score,
        format('{}{}{}', r_score, f_score, m_score) AS rfm_score
    FROM metrics_by_source WHERE monetary > 0 AND frequency > 0 AND recency >= 0) AS scored
LEFT JOIN segment_codes USING (rfm_score)
