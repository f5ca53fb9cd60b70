-- uses: latest_movements
SELECT source, customer_id, country,
    (any_value(latest_date) - max(date))::INTEGER AS recency,
    count(DISTINCT invoice_no) AS frequency,
    sum(cents) / 100 AS monetary,
    count(*) AS total_items,
    count(DISTINCT stock_code) AS unique_products,
    min(invoice_date) AS first_purchase,
    max(invoice_date) AS last_purchase,
    (2 * sum(cents) + total_items) // (2 * total_items) / 100 AS avg_order_value,
    (2 * sum(cents) + frequency) // (2 * nullif(frequency, 0)) / 100 AS avg_basket_value
FROM (SELECT *, max(date) OVER (PARTITION BY source) AS latest_date FROM latest_movements WHERE NOT is_return)
WHERE cents > 0
GROUP BY source, customer_id, country
