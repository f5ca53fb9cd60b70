-- uses: silver
WITH months AS (SELECT country, year, month, month_start, sum(cents) AS cents FROM silver GROUP BY ALL)
SELECT now.country, now.year, now.month, now.cents / 100 AS total_revenue,
    m.cents / 100 AS previous_month_revenue, y.cents / 100 AS previous_year_revenue,
    (now.cents - m.cents) / nullif(m.cents, 0) AS month_growth,
    (now.cents - y.cents) / nullif(y.cents, 0) AS year_growth
FROM months AS now
LEFT JOIN months AS m
    ON m.country IS NOT DISTINCT FROM now.country AND m.month_start = now.month_start - INTERVAL 1 MONTH
LEFT JOIN months AS y
    ON y.country IS NOT DISTINCT FROM now.country AND y.month_start = now.month_start - INTERVAL 1 YEAR
