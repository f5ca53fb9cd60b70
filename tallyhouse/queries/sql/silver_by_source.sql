-- uses: latest_movements
SELECT source, invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
    cents / 100 AS total_price, year, month, quarter, day_of_week, hour, day_name, is_weekend, product_category
FROM latest_movements WHERE NOT is_return
