-- uses: goods
WITH sold AS (
    SELECT stock_code, month_start, sum(quantity) AS units, sum(cents) AS cents FROM goods GROUP BY 1, 2
), compared AS (
    SELECT month_start, cents, old_cents, (2 * units * old_cents + old_units) // (2 * old_units) AS base
    FROM sold
    FULL JOIN (
        SELECT stock_code, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, units AS old_units, cents AS old_cents
        FROM sold) USING (stock_code, month_start)
), months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)[2:])::DATE AS month_start
    FROM sold
)
SELECT month_start,
    coalesce(sum(old_cents), 0) / 100 AS previous_revenue,
    coalesce(sum(base - old_cents), 0) / 100 AS volume_effect,
    coalesce(sum(cents - base), 0) / 100 AS price_effect,
    coalesce(sum(cents) FILTER (old_cents IS NULL), 0) / 100 AS entering_revenue,
    coalesce(sum(old_cents) FILTER (cents IS NULL), 0) / 100 AS leaving_revenue,
    coalesce(sum(cents), 0) / 100 AS revenue
FROM months LEFT JOIN compared USING (month_start) GROUP BY month_start
