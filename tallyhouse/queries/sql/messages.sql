-- uses: valid_movements
SELECT DISTINCT *, sent_at > invoice_date + INTERVAL 24 HOUR AS is_late FROM valid_movements WHERE source = 'feed'
