-- uses: silver
SELECT country, year, month,
    sum(cents) / 100 AS total_revenue,
    sum(quantity)::BIGINT AS total_quantity,
    count(DISTINCT customer_id) AS unique_customers,
    count(DISTINCT invoice_no) AS total_orders,
    count(DISTINCT stock_code) AS unique_products,
    (2 * sum(cents) + count(*)) // (2 * count(*)) / 100 AS avg_order_value,
    dense_rank() OVER (PARTITION BY year, month ORDER BY sum(cents) DESC)::INTEGER AS revenue_rank,
    dense_rank() OVER (PARTITION BY year, month ORDER BY count(DISTINCT customer_id) DESC)::INTEGER AS customer_rank
FROM silver
GROUP BY country, year, month
