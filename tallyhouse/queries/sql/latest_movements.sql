-- uses: valid_movements
-- The winning version of each line: in the history, in the feed, and in both merged.
SELECT *,
    invoice_date::DATE AS date,
    date_trunc('month', invoice_date)::DATE AS month_start,
    year(invoice_date)::INTEGER AS year,
    month(invoice_date)::INTEGER AS month,
    quarter(invoice_date)::INTEGER AS quarter,
    (dayofweek(invoice_date) + 1)::INTEGER AS day_of_week,
    hour(invoice_date)::INTEGER AS hour,
    dayname(invoice_date) AS day_name,
    (isodow(invoice_date) > 5)::INTEGER AS is_weekend,
    CASE WHEN stock_code LIKE 'POST%' THEN 'Postage' WHEN stock_code LIKE 'D%' THEN 'Discount'
         WHEN stock_code LIKE 'C%' THEN 'Cancelled' WHEN stock_code LIKE 'M%' THEN 'Manual'
         WHEN stock_code LIKE '%BANK%' THEN 'Bank_Charges' ELSE 'Product' END AS product_category
FROM (SELECT * FROM valid_movements UNION ALL SELECT * REPLACE ('merged' AS source) FROM valid_movements)
QUALIFY row_number() OVER (
    PARTITION BY source, is_return, invoice_no, stock_code, customer_id
    ORDER BY invoice_date DESC, quantity DESC, unit_price DESC,
        description NULLS LAST, country NULLS LAST, order_channel NULLS LAST) = 1
