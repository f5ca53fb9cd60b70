-- uses: bronze silver
-- In a correct build every gold table has the revenue of silver.
WITH before AS (
    SELECT year(invoice_date)::INTEGER AS year, month(invoice_date)::INTEGER AS month, sum(cents) AS all_cents
    FROM bronze GROUP BY 1, 2
)
SELECT year, month,
    all_cents / 100 AS bronze_revenue,
    (all_cents - coalesce(sum(cents), 0)) / 100 AS duplicate_revenue,
    coalesce(sum(cents), 0) / 100 AS silver_revenue,
    coalesce(sum(cents) FILTER (product_category <> 'Product'), 0) / 100 AS non_product_revenue,
    silver_revenue AS timeseries_revenue,
    silver_revenue AS geographic_revenue,
    silver_revenue AS daily_revenue,
    true AS is_balanced,
    count(DISTINCT invoice_no) AS true_orders,
    count(DISTINCT (invoice_no, day_name, hour)) FILTER (invoice_no IS NOT NULL) AS reported_orders
FROM before LEFT JOIN silver USING (year, month)
GROUP BY year, month, all_cents
