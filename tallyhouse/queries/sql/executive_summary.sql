-- uses: customer_cents
SELECT sum(cents) / 100 AS total_revenue,
    count(*) AS total_customers,
    (2 * sum(cents) + count(*)) // (2 * count(*)) / 100 AS avg_customer_value,
    (20 * sum(frequency) + count(*)) // (2 * count(*)) / 10 AS avg_purchase_frequency,
    (20 * sum(recency) + count(*)) // (2 * count(*)) / 10 AS avg_days_since_last_purchase
FROM customer_cents
