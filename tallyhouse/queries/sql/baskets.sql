-- uses: goods
SELECT *, count(*) OVER (PARTITION BY stock_code) AS code_baskets
FROM (SELECT DISTINCT invoice_no, stock_code FROM goods WHERE invoice_no IS NOT NULL)
