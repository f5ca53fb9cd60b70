-- uses: gold_sales_timeseries
SELECT year, month,
    sum(round(total_revenue * 100)) / 100 AS monthly_revenue, sum(total_orders)::BIGINT AS monthly_orders
FROM gold_sales_timeseries GROUP BY 1, 2
