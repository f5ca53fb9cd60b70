-- uses: silver calendar_dates
SELECT date,
    count(DISTINCT customer_id) FILTER (bought = date) AS active_1_day,
    count(DISTINCT customer_id) FILTER (bought > date - 7) AS active_7_days,
    count(DISTINCT customer_id) FILTER (bought > date - 30) AS active_30_days,
    count(DISTINCT customer_id) AS active_90_days
FROM calendar_dates
LEFT JOIN (SELECT DISTINCT customer_id, date AS bought FROM silver) ON bought BETWEEN date - 89 AND date
GROUP BY date
