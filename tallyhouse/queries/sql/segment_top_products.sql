-- uses: goods gold_customer_analytics
WITH sales AS (
    SELECT customer_segment, stock_code, sum(cents) AS cents, count(DISTINCT goods.customer_id) AS buyers
    FROM goods
    JOIN gold_customer_analytics AS c
        ON goods.customer_id = c.customer_id AND goods.country IS NOT DISTINCT FROM c.country
    GROUP BY customer_segment, stock_code
)
SELECT customer_segment,
    row_number() OVER (PARTITION BY customer_segment ORDER BY cents DESC, stock_code)::INTEGER AS product_rank,
    stock_code, cents / 100 AS revenue, buyers,
    (cents / nullif(sum(cents) OVER (PARTITION BY customer_segment), 0))
        / nullif(sum(cents) OVER (PARTITION BY stock_code) / nullif(sum(cents) OVER (), 0), 0) AS lift
FROM sales QUALIFY product_rank <= 10 AND cents > 0
