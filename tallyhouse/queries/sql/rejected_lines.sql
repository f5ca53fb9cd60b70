-- uses: typed_lines
SELECT * FROM (
    SELECT invoice_no, stock_code, description, quantity, date_text AS invoice_date, unit_price,
        if(isfinite(customer_number), customer_number, NULL) AS customer_id, country,
        coalesce(quantity <= 0, true) AS bad_quantity,
        coalesce(unit_price <= 0, true) AS bad_price,
        typed_lines.customer_id IS NULL AS no_customer,
        typed_lines.invoice_date IS NULL AS bad_date
    FROM typed_lines WHERE source = 'history')
WHERE bad_quantity OR bad_price OR no_customer OR bad_date
