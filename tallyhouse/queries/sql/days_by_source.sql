-- uses: latest_movements
SELECT source, date,
    sum(cents) / 100 AS daily_revenue,
    sum(quantity)::BIGINT AS daily_quantity,
    count(DISTINCT invoice_no) AS daily_orders,
    count(DISTINCT customer_id) AS daily_customers,
    count(DISTINCT stock_code) AS daily_products,
    (2 * sum(cents) + count(*)) // (2 * count(*)) / 100 AS avg_order_value,
    (2 * sum(cents) + daily_customers) // (2 * daily_customers) / 100 AS revenue_per_customer,
    year, month, day_of_week, is_weekend,
    (2 * sum(sum(cents)) OVER short + count(*) OVER short) // (2 * count(*) OVER short) / 100 AS moving_avg_7_days,
    (2 * sum(sum(cents)) OVER long + count(*) OVER long) // (2 * count(*) OVER long) / 100 AS moving_avg_30_days
FROM latest_movements WHERE NOT is_return
GROUP BY source, date, year, month, day_of_week, is_weekend
WINDOW short AS (PARTITION BY source ORDER BY date ROWS 6 PRECEDING),
       long AS (PARTITION BY source ORDER BY date ROWS 29 PRECEDING)
