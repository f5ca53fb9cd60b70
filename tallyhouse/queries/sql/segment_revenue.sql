-- uses: customer_cents
SELECT customer_segment, count(*) AS customer_count, sum(cents) / 100 AS total_revenue
FROM customer_cents GROUP BY 1 ORDER BY 2 DESC, 1
