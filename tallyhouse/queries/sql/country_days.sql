-- uses: silver calendar_dates
SELECT country, date, sum(cents) AS cents
FROM (
    SELECT country, date, cents FROM silver
    UNION ALL
    SELECT country, unnest((SELECT list(date) FROM calendar_dates)), 0 FROM (SELECT DISTINCT country FROM silver))
GROUP BY country, date
