-- uses: goods
SELECT stock_code, count(*) AS week_count, min(cents_each) / 100 AS min_price, max(cents_each) / 100 AS max_price,
    if(min(units) = max(units), 0, regr_slope(ln(units), ln(cents_each / 100))) AS elasticity
FROM (
    SELECT stock_code, sum(quantity) AS units, (2 * sum(cents) + units) // (2 * units) AS cents_each
    FROM goods GROUP BY stock_code, date_trunc('week', date))
WHERE cents_each > 0
GROUP BY stock_code HAVING count(*) >= 8 AND count(DISTINCT cents_each) > 1
