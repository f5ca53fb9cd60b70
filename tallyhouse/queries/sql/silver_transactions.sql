-- uses: silver_by_source
SELECT * EXCLUDE (source) FROM silver_by_source WHERE source = 'history'
