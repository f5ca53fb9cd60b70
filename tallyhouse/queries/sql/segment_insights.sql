-- uses: customer_cents
SELECT customer_segment,
    count(*) AS customer_count,
    (2 * sum(cents) + count(*)) // (2 * count(*)) / 100 AS avg_spending,
    (20 * sum(frequency) + count(*)) // (2 * count(*)) / 10 AS avg_frequency,
    (20 * sum(recency) + count(*)) // (2 * count(*)) / 10 AS avg_recency,
    sum(cents) / 100 AS total_revenue,
    (20000 * sum(cents) + sum(sum(cents)) OVER ()) // (2 * sum(sum(cents)) OVER ()) / 100 AS revenue_share
FROM customer_cents GROUP BY customer_segment ORDER BY sum(cents) DESC, customer_segment
