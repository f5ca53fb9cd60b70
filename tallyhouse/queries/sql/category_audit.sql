-- uses: silver
SELECT stock_code, product_category, count(*) AS line_count, sum(cents) / 100 AS total_revenue,
    stock_code GLOB '*[0-9][0-9][0-9]*' AS looks_like_product
FROM silver WHERE product_category <> 'Product' GROUP BY stock_code, product_category
