-- uses: silver
SELECT * FROM silver WHERE product_category = 'Product' AND stock_code IS NOT NULL
