-- uses: bronze
SELECT count(*) AS line_count, count(DISTINCT customer_id) AS unique_customers,
    min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date
FROM bronze
