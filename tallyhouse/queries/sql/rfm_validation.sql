-- uses: silver rfm_metrics
SELECT (SELECT max(invoice_date) FROM silver) AS analysis_date,
    count(*) AS customer_count,
    count(*) FILTER (monetary <= 0) AS invalid_monetary,
    count(*) FILTER (frequency <= 0) AS invalid_frequency,
    count(*) FILTER (recency < 0) AS invalid_recency,
    count(*) FILTER (monetary > 0 AND frequency > 0 AND recency >= 0) AS valid_customers
FROM rfm_metrics
