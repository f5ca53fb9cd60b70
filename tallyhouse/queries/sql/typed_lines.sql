-- The rows of both inputs with a parsed date and a whole customer id, null where these are unusable.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(invoice_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d\d') AND invoice_date NOT LIKE '%/0000 %'
         THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END AS invoice_date,
    CASE WHEN isfinite(unit_price) THEN unit_price END AS unit_price,
    try_cast(trunc(customer_id) AS INTEGER) AS customer_id),
    invoice_date AS date_text,
    customer_id AS customer_number
FROM (SELECT 'history' AS source, * FROM invoice_lines UNION ALL BY NAME SELECT 'feed' AS source, * FROM invoice_feed)
