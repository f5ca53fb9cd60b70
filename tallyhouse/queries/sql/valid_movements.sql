-- uses: typed_lines
-- Valid sales and returns, with prices in ten-thousandths and line totals in cents.
SELECT * EXCLUDE (date_text, customer_number) REPLACE (abs(quantity::BIGINT)::INTEGER AS quantity),
    quantity < 0 AS is_return,
    (try_cast(unit_price::VARCHAR AS DECIMAL(22, 4))::DECIMAL(30, 4) * 10000)::HUGEINT AS price,
    (abs(quantity::BIGINT) * price + 50) // 100 AS cents
FROM typed_lines
WHERE abs(quantity::BIGINT) BETWEEN 1 AND 2147483647 AND unit_price > 0
  AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
