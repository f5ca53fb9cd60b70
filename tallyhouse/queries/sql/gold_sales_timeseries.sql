-- uses: silver
SELECT year, month, quarter, day_name, is_weekend, hour,
    sum(cents) / 100 AS total_revenue,
    sum(quantity)::BIGINT AS total_quantity,
    count(DISTINCT invoice_no) AS total_orders,
    count(DISTINCT customer_id) AS unique_customers,
    count(DISTINCT stock_code) AS unique_products,
    (2 * sum(cents) + count(*)) // (2 * count(*)) / 100 AS avg_order_value,
    (2 * sum(cents) + total_orders) // (2 * nullif(total_orders, 0)) / 100 AS avg_basket_value,
    (sum(cents) - lag(sum(cents)) OVER (ORDER BY year, month, hour, day_of_week)) / 100 AS revenue_growth
FROM silver
GROUP BY year, month, quarter, day_name, is_weekend, hour, day_of_week
