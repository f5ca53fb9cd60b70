-- uses: gold_daily_metrics
SELECT date, daily_revenue, daily_orders, daily_customers, moving_avg_7_days
FROM gold_daily_metrics ORDER BY date DESC LIMIT 10
