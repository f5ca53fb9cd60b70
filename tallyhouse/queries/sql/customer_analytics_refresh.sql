-- uses: customers_by_source gold_customer_analytics
SELECT new.* EXCLUDE (source), old.customer_segment AS previous_segment
FROM customers_by_source AS new
LEFT JOIN gold_customer_analytics AS old
    ON new.customer_id = old.customer_id AND new.country IS NOT DISTINCT FROM old.country
WHERE source = 'merged'
