-- uses: silver
SELECT country, month_start, product_category,
    grouping(country) = 1 AS all_countries,
    grouping(month_start) = 1 AS all_months,
    grouping(product_category) = 1 AS all_categories,
    sum(cents) / 100 AS total_revenue,
    sum(quantity)::BIGINT AS total_quantity,
    count(DISTINCT invoice_no) AS total_orders,
    count(DISTINCT customer_id) AS unique_customers,
    count(DISTINCT stock_code) AS unique_products
FROM silver GROUP BY CUBE (country, month_start, product_category) HAVING count(*) > 0
