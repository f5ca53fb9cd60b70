-- uses: days_by_source
SELECT * EXCLUDE (source) FROM days_by_source WHERE source = 'history'
