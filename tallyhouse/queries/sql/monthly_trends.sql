-- uses: timeseries_months
SELECT printf('%d-%02d', year, month) AS year_month, monthly_revenue, monthly_orders
FROM timeseries_months ORDER BY year, month
