-- uses: latest_movements
SELECT stock_code,
    sum(if(is_return, 0, quantity))::BIGINT AS sold_quantity,
    sum(if(is_return, 0, cents)) / 100 AS gross_revenue,
    sum(if(is_return, quantity, 0))::BIGINT AS returned_quantity,
    sum(if(is_return, cents, 0)) / 100 AS returned_value,
    sum(if(is_return, -cents, cents)) / 100 AS net_revenue,
    returned_quantity / nullif(sold_quantity, 0) AS return_rate
FROM latest_movements WHERE source = 'history' GROUP BY stock_code
