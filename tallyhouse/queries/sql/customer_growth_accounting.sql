-- uses: silver
WITH active AS (
    SELECT customer_id, month_start, sum(cents) AS cents,
        month_start = min(month_start) OVER (PARTITION BY customer_id) AS is_new
    FROM silver GROUP BY customer_id, month_start
), states AS (
    SELECT month_start, cents,
        CASE WHEN is_new IS NULL THEN 'lapsed' WHEN is_new THEN 'new' WHEN was_active THEN 'retained'
             ELSE 'reactivated' END AS kind
    FROM active
    FULL JOIN (
        SELECT customer_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, true AS was_active FROM active)
    USING (customer_id, month_start)
), months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM active
)
SELECT month_start,
    count(*) FILTER (kind = 'new') AS new_customers,
    count(*) FILTER (kind = 'retained') AS retained_customers,
    count(*) FILTER (kind = 'reactivated') AS reactivated_customers,
    count(*) FILTER (kind = 'lapsed') AS lapsed_customers,
    sum(if(kind = 'new', cents, 0)) / 100 AS new_revenue,
    sum(if(kind = 'retained', cents, 0)) / 100 AS retained_revenue,
    sum(if(kind = 'reactivated', cents, 0)) / 100 AS reactivated_revenue
FROM months LEFT JOIN states USING (month_start) GROUP BY month_start
