-- uses: rfm_grid
SELECT rfm_label AS rfm_combination, * EXCLUDE (rfm_label),
    customer_count * round(avg_spending * 100) / 100 AS revenue_potential
FROM rfm_grid ORDER BY customer_count DESC, rfm_label LIMIT 10
