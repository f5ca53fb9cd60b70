-- uses: typed_lines
SELECT sent_at::DATE AS sent_date,
    count(DISTINCT message_id) AS message_count,
    count(*) - message_count AS repeated_deliveries,
    count(DISTINCT message_id) FILTER (invoice_date IS NULL) AS undated_messages,
    count(DISTINCT message_id) FILTER (sent_at < invoice_date) AS early_messages,
    count(DISTINCT message_id) FILTER (sent_at > invoice_date + INTERVAL 24 HOUR) AS late_messages,
    max(date_diff('minute', invoice_date, date_trunc('minute', sent_at))) AS max_delay_minutes
FROM typed_lines WHERE source = 'feed' GROUP BY 1
