-- uses: bronze silver rfm_metrics rfm_scores gold_product_performance gold_daily_metrics
SELECT 'raw' AS stage, count(*) AS row_count FROM invoice_lines
UNION ALL SELECT 'bronze', count(*) FROM bronze
UNION ALL SELECT 'enriched', count(*) FROM bronze
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'customers', count(*) FROM rfm_metrics
UNION ALL SELECT 'valid_customers', count(*) FROM rfm_scores
UNION ALL SELECT 'products', count(*) FROM gold_product_performance
UNION ALL SELECT 'days', count(*) FROM gold_daily_metrics
