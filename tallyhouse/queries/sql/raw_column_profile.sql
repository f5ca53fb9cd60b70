WITH cells AS (
    SELECT unnest(range(8)) AS place,
        unnest([invoice_no, stock_code, description, NULL, invoice_date, NULL, NULL, country]) AS text,
        unnest([NULL, NULL, NULL, quantity, NULL, unit_price, customer_id, NULL]) AS number
    FROM invoice_lines
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY place, text, number) AS copies,
        coalesce(text IS NOT NULL OR NOT isnan(number), false) AS present
    FROM cells
), names AS (
    SELECT unnest(range(8)) AS place,
        unnest(['invoice_no', 'stock_code', 'description', 'quantity', 'invoice_date', 'unit_price', 'customer_id',
                'country']) AS column_name
)
SELECT column_name,
    count(copies) AS row_count,
    count(copies) - count(text) - count(number) AS null_count,
    count(*) FILTER (isnan(number)) AS nan_count,
    count(*) FILTER (regexp_full_match(text, ' *')) AS blank_count,
    count(*) FILTER ((text LIKE ' %' OR text LIKE '% ') AND NOT regexp_full_match(text, ' *')) AS padded_count,
    count(DISTINCT text) + count(DISTINCT number) FILTER (present) AS distinct_count,
    coalesce(max(copies) FILTER (present), 0) AS top_value_count,
    max(length(text))::INTEGER AS max_length
FROM names LEFT JOIN counted USING (place) GROUP BY column_name
