-- uses: valid_movements
SELECT * FROM valid_movements WHERE source = 'history' AND NOT is_return
