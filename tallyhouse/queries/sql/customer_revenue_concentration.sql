-- uses: silver
SELECT top_percent, count(*) AS customer_count, sum(spent) / 100 AS revenue, min(spent) / 100 AS min_revenue,
    sum(sum(spent)) OVER (ORDER BY top_percent) / nullif(sum(sum(spent)) OVER (), 0) AS cumulative_share
FROM (
    SELECT sum(cents) AS spent, ntile(100) OVER (ORDER BY sum(cents) DESC, customer_id)::INTEGER AS top_percent
    FROM silver GROUP BY customer_id)
GROUP BY top_percent
