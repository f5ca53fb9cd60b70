-- uses: silver
SELECT stock_code, description, product_category,
    sum(quantity)::BIGINT AS total_quantity_sold,
    sum(cents) / 100 AS total_revenue,
    count(DISTINCT customer_id) AS unique_customers,
    count(DISTINCT invoice_no) AS unique_orders,
    count(*) AS total_transactions,
    (sum(price) + 50 * count(*)) // (100 * count(*)) / 100 AS avg_unit_price,
    (200 * sum(quantity) + count(*)) // (2 * count(*)) / 100 AS avg_quantity_per_order,
    (2 * sum(cents) + unique_orders) // (2 * nullif(unique_orders, 0)) / 100 AS avg_revenue_per_order,
    dense_rank() OVER (ORDER BY sum(cents) DESC)::INTEGER AS revenue_rank,
    dense_rank() OVER (ORDER BY sum(quantity) DESC)::INTEGER AS quantity_rank,
    dense_rank() OVER (ORDER BY count(DISTINCT customer_id) DESC)::INTEGER AS popularity_rank
FROM silver WHERE product_category = 'Product'
GROUP BY stock_code, description, product_category
