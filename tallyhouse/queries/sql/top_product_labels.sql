-- uses: gold_product_performance
SELECT regexp_replace(description, '(?s)^(.{30}).+$', '\1...') AS product_name,
    total_revenue, total_quantity_sold, unique_customers
FROM gold_product_performance ORDER BY revenue_rank, stock_code NULLS LAST, description NULLS LAST LIMIT 15
