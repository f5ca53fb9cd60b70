-- uses: latest_movements silver
SELECT r.invoice_no, r.stock_code, r.customer_id,
    r.invoice_date AS return_date, r.quantity AS returned_quantity, r.cents / 100 AS returned_value,
    s.invoice_no AS sale_invoice_no, s.invoice_date AS sale_date, s.quantity AS sale_quantity,
    (r.date - s.date)::INTEGER AS days_to_return,
    CASE WHEN s.quantity IS NULL THEN 'unmatched' WHEN r.quantity > s.quantity THEN 'excess' ELSE 'matched' END
        AS match_status
FROM latest_movements AS r
LEFT JOIN silver AS s
    ON s.customer_id = r.customer_id AND s.stock_code = r.stock_code AND s.invoice_date <= r.invoice_date
WHERE r.source = 'history' AND r.is_return
QUALIFY row_number() OVER (
    PARTITION BY r.invoice_no, r.stock_code, r.customer_id ORDER BY s.invoice_date DESC, s.invoice_no NULLS LAST) = 1
