-- uses: metrics_by_source
SELECT * EXCLUDE (source) FROM metrics_by_source WHERE source = 'history'
