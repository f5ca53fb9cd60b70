-- uses: silver
WITH tidied AS (
    SELECT *, nullif(upper(regexp_replace(trim(description, ' '), ' +', ' ', 'g')), '') AS name FROM silver
)
SELECT stock_code, product_category,
    first(name ORDER BY uses DESC, name) AS description,
    count(DISTINCT name) AS description_count,
    count(*) AS line_count,
    sum(cents) / 100 AS total_revenue,
    min(invoice_date) AS first_sold,
    max(invoice_date) AS last_sold
FROM (SELECT *, count(name) OVER (PARTITION BY stock_code, name) AS uses FROM tidied)
WHERE stock_code IS NOT NULL
GROUP BY stock_code, product_category
