-- uses: messages gold_customer_analytics
SELECT invoice_date::DATE AS date, coalesce(c.customer_segment, 'Unscored') AS customer_segment,
    count(*) AS line_count, sum(cents) / 100 AS revenue, count(DISTINCT m.customer_id) AS buyers
FROM messages AS m
LEFT JOIN gold_customer_analytics AS c ON m.customer_id = c.customer_id AND m.country IS NOT DISTINCT FROM c.country
WHERE NOT is_return GROUP BY 1, 2
