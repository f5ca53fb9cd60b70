-- uses: silver
WITH days AS (
    SELECT *, date - lag(date) OVER (PARTITION BY customer_id ORDER BY date) AS gap, max(date) OVER () AS latest
    FROM (SELECT DISTINCT customer_id, date FROM silver)
)
SELECT customer_id, count(*) AS purchase_days, avg(gap) AS mean_gap, median(gap)::DOUBLE AS median_gap,
    max(gap)::INTEGER AS max_gap, (max(latest) - max(date))::INTEGER AS days_since_last,
    days_since_last > 2 * median_gap AS is_overdue
FROM days GROUP BY customer_id HAVING count(*) > 1
