-- uses: silver
SELECT invoice_no, stock_code, customer_id, cents / 100 AS total_price,
    coalesce(category, 'Product') AS product_category, rule_id
FROM silver
LEFT JOIN (
    SELECT stock_code, arg_min(category_name, rule_id) AS category, min(rule_id) AS rule_id
    FROM (SELECT DISTINCT stock_code FROM silver)
    JOIN category_rules ON CASE match_kind WHEN 'prefix' THEN starts_with(stock_code, match_text)
                                           WHEN 'contains' THEN contains(stock_code, match_text) END
    WHERE match_text <> '' AND category_name IS NOT NULL
    GROUP BY stock_code) USING (stock_code)
