-- uses: goods
SELECT invoice_no, stock_code, customer_id, invoice_date, unit_price, middle / 10000 AS median_price,
    if(price >= 5 * middle, 'high', 'low') AS direction
FROM goods
JOIN (
    SELECT stock_code, list(price ORDER BY price)[(count(*) + 1) // 2] AS middle
    FROM goods GROUP BY stock_code HAVING count(*) >= 5) USING (stock_code)
WHERE middle > 0 AND (price >= 5 * middle OR 5 * price <= middle)
