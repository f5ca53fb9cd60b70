-- uses: country_days
SELECT country, date, cents / 100 AS revenue, usual / 100 AS usual_revenue,
    if(cents >= 2 * usual, 'spike', 'drop') AS direction
FROM (
    SELECT *, median(cents::DOUBLE) OVER earlier AS usual, count(*) OVER earlier AS weeks
    FROM country_days
    WINDOW earlier AS (PARTITION BY country, dayofweek(date) ORDER BY date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING))
WHERE weeks = 8 AND usual > 0 AND (cents >= 2 * usual OR 2 * cents <= usual)
