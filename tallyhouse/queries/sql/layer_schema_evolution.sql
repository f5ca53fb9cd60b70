-- uses: valid_movements
WITH loaded AS (
    SELECT *, unnest(if(source = 'history', [1, 2, 3], [2])) AS run_no FROM valid_movements WHERE NOT is_return
), stored AS (
    SELECT run_no, 'bronze' AS layer, order_channel FROM loaded
    UNION ALL
    SELECT run_no, 'silver', order_channel FROM loaded
    QUALIFY row_number() OVER (
        PARTITION BY run_no, invoice_no, stock_code, customer_id
        ORDER BY invoice_date DESC, quantity DESC, unit_price DESC,
            description NULLS LAST, country NULLS LAST, order_channel NULLS LAST) = 1
)
SELECT run_no, layer, count(stored.layer) AS row_count, run_no > 1 AS has_channel, count(order_channel) AS channel_rows
FROM (SELECT run_no, unnest(['bronze', 'silver']) AS layer FROM unnest([1, 2, 3]) AS runs(run_no))
LEFT JOIN stored USING (run_no, layer)
GROUP BY run_no, layer
