-- uses: goods
WITH days AS (
    SELECT stock_code, date, price FROM goods GROUP BY stock_code, date, price
    QUALIFY row_number() OVER (PARTITION BY stock_code, date ORDER BY count(*) DESC, price DESC) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY date)
        - row_number() OVER (PARTITION BY stock_code, price ORDER BY date) AS run
    FROM days
)
SELECT stock_code, min(date) AS valid_from, lead(min(date)) OVER history AS valid_to,
    price / 10000 AS unit_price, lag(price) OVER history / 10000 AS previous_price, count(*) AS selling_days
FROM runs GROUP BY stock_code, price, run
WINDOW history AS (PARTITION BY stock_code ORDER BY min(date))
