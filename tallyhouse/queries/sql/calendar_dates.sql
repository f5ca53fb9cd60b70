-- uses: silver
SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM silver
