-- uses: bronze_transactions silver_transactions gold_customer_analytics gold_product_performance
-- uses: gold_sales_timeseries gold_geographic_performance gold_daily_metrics
SELECT 'bronze_transactions' AS table_name, count(*) AS row_count, coalesce(fsum(total_price), 0) AS revenue
FROM bronze_transactions
UNION ALL SELECT 'silver_transactions', count(*), coalesce(fsum(total_price), 0) FROM silver_transactions
UNION ALL SELECT 'gold_customer_analytics', count(*), coalesce(fsum(monetary), 0) FROM gold_customer_analytics
UNION ALL SELECT 'gold_product_performance', count(*), coalesce(fsum(total_revenue), 0) FROM gold_product_performance
UNION ALL SELECT 'gold_sales_timeseries', count(*), coalesce(fsum(total_revenue), 0) FROM gold_sales_timeseries
UNION ALL SELECT 'gold_geographic_performance', count(*), coalesce(fsum(total_revenue), 0)
FROM gold_geographic_performance
UNION ALL SELECT 'gold_daily_metrics', count(*), coalesce(fsum(daily_revenue), 0) FROM gold_daily_metrics
