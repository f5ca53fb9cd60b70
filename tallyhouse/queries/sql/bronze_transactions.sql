-- uses: bronze
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
    quantity * unit_price AS total_price
FROM bronze
