-- uses: messages
SELECT date_trunc('hour', invoice_date) AS hour_start, country,
    count(*) AS line_count, sum(quantity)::BIGINT AS total_quantity, sum(cents) / 100 AS revenue
FROM messages WHERE NOT is_return AND NOT is_late GROUP BY 1, 2
