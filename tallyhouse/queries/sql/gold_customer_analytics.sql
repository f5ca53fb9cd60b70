-- uses: customers_by_source
SELECT * EXCLUDE (source) FROM customers_by_source WHERE source = 'history'
