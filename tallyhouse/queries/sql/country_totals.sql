-- uses: silver
SELECT country, sum(cents) / 100 AS total_revenue, count(DISTINCT (customer_id, month_start)) AS total_customers
FROM silver GROUP BY country ORDER BY sum(cents) DESC, country NULLS LAST LIMIT 10
