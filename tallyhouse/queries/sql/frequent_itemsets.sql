-- uses: baskets
WITH RECURSIVE common AS (
    SELECT * FROM (SELECT *, (SELECT count(DISTINCT invoice_no) FROM baskets) AS all_baskets FROM baskets)
    WHERE code_baskets >= 10 AND 200 * code_baskets >= all_baskets
), occurrences AS (
    SELECT invoice_no, [stock_code] AS stock_codes, all_baskets FROM common
    UNION ALL
    SELECT invoice_no, list_append(stock_codes, stock_code), common.all_baskets
    FROM occurrences JOIN common USING (invoice_no)
    WHERE stock_code > stock_codes[-1]
    QUALIFY count(*) OVER (PARTITION BY stock_codes, stock_code) >= greatest(10, common.all_baskets / 200)
)
SELECT stock_codes, len(stock_codes)::INTEGER AS set_size, count(*) AS basket_count, count(*) / all_baskets AS support
FROM occurrences WHERE len(stock_codes) > 1 GROUP BY stock_codes, all_baskets
