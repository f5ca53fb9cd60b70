-- uses: days_by_source gold_daily_metrics
SELECT new.* EXCLUDE (source), old.daily_revenue AS previous_revenue
FROM days_by_source AS new LEFT JOIN gold_daily_metrics AS old ON new.date = old.date
WHERE source = 'merged'
