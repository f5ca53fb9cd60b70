-- uses: customers_by_source
SELECT *, round(monetary * 100)::HUGEINT AS cents FROM customers_by_source WHERE source = 'history'
