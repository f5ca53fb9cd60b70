-- uses: baskets
-- Brute force, fit for test sizes only.
SELECT a.stock_code AS code, b.stock_code AS other, a.code_baskets, b.code_baskets AS other_baskets, count(*) AS shared
FROM baskets AS a JOIN baskets AS b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code
GROUP BY ALL
