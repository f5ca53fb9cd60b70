-- uses: messages
WITH lines AS (
    SELECT *, invoice_date > lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date)
        + INTERVAL 30 MINUTE AS after_pause
    FROM messages WHERE NOT is_return AND NOT is_late
)
SELECT customer_id, min(invoice_date) AS session_start, max(invoice_date) AS session_end,
    count(*) AS line_count, count(DISTINCT invoice_no) AS invoice_count, sum(cents) / 100 AS revenue
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS visit FROM lines)
GROUP BY customer_id, visit
