-- uses: silver segment_codes
WITH accounts AS (
    SELECT customer_id,
        first(country ORDER BY country_cents DESC, country NULLS LAST) AS home_country,
        count(DISTINCT [country]) AS country_count,
        ((SELECT max(date) FROM silver) - max(date))::INTEGER AS recency,
        count(DISTINCT invoice_no) AS frequency,
        sum(cents) / 100 AS monetary
    FROM (SELECT *, sum(cents) OVER (PARTITION BY customer_id, country) AS country_cents FROM silver WHERE cents > 0)
    GROUP BY customer_id HAVING frequency > 0
), scored AS (
    SELECT *,
        (6 - ntile(5) OVER (ORDER BY recency, customer_id))::INTEGER AS r_score,
        (6 - ntile(5) OVER (ORDER BY frequency DESC, customer_id))::INTEGER AS f_score,
        (6 - ntile(5) OVER (ORDER BY monetary DESC, customer_id))::INTEGER AS m_score,
        format('{}{}{}', r_score, f_score, m_score) AS rfm_score
    FROM accounts
)
SELECT scored.*, coalesce(segment, 'Others') AS customer_segment FROM scored LEFT JOIN segment_codes USING (rfm_score)
