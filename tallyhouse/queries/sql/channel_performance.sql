-- uses: latest_movements
SELECT date_trunc('week', date)::DATE AS week_start, order_channel,
    sum(cents) / 100 AS total_revenue,
    count(DISTINCT invoice_no) AS total_orders,
    count(DISTINCT customer_id) AS unique_customers,
    (2 * sum(cents) + total_orders) // (2 * nullif(total_orders, 0)) / 100 AS avg_basket_value,
    sum(cents) / nullif(sum(sum(cents)) OVER (PARTITION BY week_start), 0) AS share
FROM latest_movements WHERE source = 'merged' AND NOT is_return GROUP BY 1, 2
