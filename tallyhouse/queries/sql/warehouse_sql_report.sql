-- uses: silver gold_customer_analytics gold_product_performance gold_geographic_performance
SELECT s.year, s.month, s.country, coalesce(c.customer_segment, 'Unscored') AS customer_segment,
    sum(s.cents) / 100 AS revenue,
    count(DISTINCT s.customer_id) AS buyers,
    coalesce(sum(s.cents) FILTER (p.revenue_rank <= 10), 0) / 100 AS best_seller_revenue,
    min(g.revenue_rank) AS country_rank,
    sum(s.cents) / 100 / nullif(min(g.total_revenue), 0) AS country_share
FROM silver s
LEFT JOIN gold_customer_analytics c ON c.customer_id = s.customer_id AND c.country IS NOT DISTINCT FROM s.country
LEFT JOIN gold_product_performance p
    ON p.stock_code IS NOT DISTINCT FROM s.stock_code AND p.description IS NOT DISTINCT FROM s.description
JOIN gold_geographic_performance g ON g.country IS NOT DISTINCT FROM s.country AND g.year = s.year AND g.month = s.month
GROUP BY 1, 2, 3, 4
