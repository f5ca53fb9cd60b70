-- uses: silver
WITH cohorts AS (
    SELECT customer_id, min(month_start) AS cohort_month, count(*) OVER (PARTITION BY min(month_start)) AS cohort_size
    FROM silver GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INTEGER AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    sum(cents) / 100 AS revenue,
    active_customers / cohort_size AS retention
FROM silver JOIN cohorts USING (customer_id) GROUP BY 1, 2, 3
