-- uses: silver_by_source silver_transactions
SELECT new.* EXCLUDE (source),
    CASE WHEN old.customer_id IS NULL THEN 'inserted'
         WHEN (new.description, new.quantity, new.invoice_date, new.unit_price, new.country)
              IS DISTINCT FROM (old.description, old.quantity, old.invoice_date, old.unit_price, old.country)
              THEN 'updated'
         ELSE 'unchanged' END AS change_kind
FROM silver_by_source AS new
LEFT JOIN silver_transactions AS old
    ON new.invoice_no IS NOT DISTINCT FROM old.invoice_no AND new.stock_code IS NOT DISTINCT FROM old.stock_code
    AND new.customer_id = old.customer_id
WHERE source = 'merged'
