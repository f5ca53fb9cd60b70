WITH cut AS (
    SELECT file_name, raw_text, regexp_extract_all(raw_text || ',', '("(?:[^"]|"")*"|(?:[^",][^,]*)?),', 1) AS fields
    FROM invoice_csv_records
    WHERE trim(raw_text, ' ') <> ''
      AND raw_text <> 'invoice_no,stock_code,description,quantity,invoice_date,unit_price,customer_id,country'
), checked AS (
    SELECT *,
        [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '') FOR field IN fields] AS v,
        len(fields) = 8 AND array_to_string(fields, ',') = raw_text
            AND (v[4] IS NULL OR (regexp_full_match(v[4], '[+-]?\d+') AND try_cast(v[4] AS INTEGER) IS NOT NULL))
            AND (v[6] IS NULL OR regexp_full_match(v[6], '[+-]?(\d+\.?\d*|\.\d+)'))
            AND (v[7] IS NULL OR regexp_full_match(v[7], '[+-]?(\d+\.?\d*|\.\d+)')) AS well_formed,
        if(well_formed, v, NULL) AS kept
    FROM cut
)
SELECT file_name, kept[1] AS invoice_no, kept[2] AS stock_code, kept[3] AS description,
    kept[4]::INTEGER AS quantity, kept[5] AS invoice_date, kept[6]::DOUBLE AS unit_price,
    kept[7]::DOUBLE AS customer_id, kept[8] AS country, if(well_formed, NULL, raw_text) AS malformed_text
FROM checked
