-- uses: bronze silver
SELECT kept.invoice_no, kept.stock_code, kept.customer_id,
    count(*) AS line_count,
    count(DISTINCT (b.description, b.quantity, b.invoice_date, b.unit_price, b.country)) AS version_count,
    kept.quantity AS kept_quantity,
    kept.cents / 100 AS kept_revenue,
    (sum(b.quantity) - kept.quantity)::BIGINT AS dropped_quantity,
    (sum(b.cents) - kept.cents) / 100 AS dropped_revenue
FROM bronze AS b
JOIN silver AS kept ON b.invoice_no IS NOT DISTINCT FROM kept.invoice_no
    AND b.stock_code IS NOT DISTINCT FROM kept.stock_code AND b.customer_id = kept.customer_id
GROUP BY kept.invoice_no, kept.stock_code, kept.customer_id, kept.quantity, kept.cents
HAVING count(*) > 1
