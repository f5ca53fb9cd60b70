-- uses: timeseries_months
SELECT * FROM timeseries_months ORDER BY year, month LIMIT 12
