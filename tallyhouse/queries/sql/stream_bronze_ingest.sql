-- uses: messages
SELECT message_id, sent_at,
    invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
    quantity * unit_price AS total_price, order_channel
FROM messages WHERE NOT is_return
