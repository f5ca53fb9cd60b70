-- uses: latest_movements
SELECT * FROM latest_movements WHERE source = 'history' AND NOT is_return
