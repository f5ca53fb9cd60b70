-- uses: goods
SELECT stock_code, cents / 100 AS revenue,
    row_number() OVER best_first AS revenue_position,
    sum(cents) OVER best_first / nullif(sum(cents) OVER (), 0) AS cumulative_share,
    CASE WHEN 100 * (sum(cents) OVER best_first - cents) < 80 * sum(cents) OVER () THEN 'A'
         WHEN 100 * (sum(cents) OVER best_first - cents) < 95 * sum(cents) OVER () THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT stock_code, sum(cents) AS cents FROM goods GROUP BY stock_code)
WINDOW best_first AS (ORDER BY cents DESC, stock_code)
