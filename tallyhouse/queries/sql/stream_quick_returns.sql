-- uses: messages
SELECT r.message_id, customer_id, stock_code, r.invoice_date AS return_date, r.quantity AS returned_quantity,
    count(*) AS sale_count, max(s.invoice_date) AS last_sale_date
FROM messages AS r JOIN messages AS s USING (customer_id, stock_code)
WHERE r.is_return AND NOT s.is_return AND NOT r.is_late AND NOT s.is_late
  AND r.invoice_date BETWEEN s.invoice_date AND s.invoice_date + INTERVAL 168 HOUR
GROUP BY ALL
