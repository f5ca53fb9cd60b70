-- uses: latest_movements silver gold_geographic_performance
SELECT *, false AS is_restated FROM gold_geographic_performance
WHERE make_date(year, month, 1) < (SELECT max(month_start) FROM silver)
UNION ALL
SELECT country, year, month, sum(cents) / 100, sum(quantity)::BIGINT,
    count(DISTINCT customer_id), count(DISTINCT invoice_no), count(DISTINCT stock_code),
    (2 * sum(cents) + count(*)) // (2 * count(*)) / 100,
    dense_rank() OVER (ORDER BY sum(cents) DESC)::INTEGER,
    dense_rank() OVER (ORDER BY count(DISTINCT customer_id) DESC)::INTEGER,
    true
FROM latest_movements
WHERE source = 'merged' AND NOT is_return AND month_start = (SELECT max(month_start) FROM silver)
GROUP BY country, year, month
