-- uses: silver
SELECT invoice_no, customer_id,
    min(invoice_date) AS invoice_date,
    count(*) AS line_count,
    sum(quantity)::BIGINT AS total_quantity,
    sum(cents) / 100 AS invoice_value,
    sum(if(product_category = 'Product', cents, 0)) / 100 AS product_value,
    sum(if(product_category = 'Postage', cents, 0)) / 100 AS postage_value,
    row_number() OVER history AS order_number,
    sum(sum(cents)) OVER history / 100 AS running_value
FROM silver WHERE invoice_no IS NOT NULL
GROUP BY invoice_no, customer_id
WINDOW history AS (PARTITION BY customer_id ORDER BY min(silver.invoice_date), invoice_no)
