-- uses: country_days
SELECT country, date, cents / 100 AS revenue,
    (2 * sum(cents) OVER short + count(*) OVER short) // (2 * count(*) OVER short) / 100 AS avg_7_days,
    (2 * sum(cents) OVER long + count(*) OVER long) // (2 * count(*) OVER long) / 100 AS avg_30_days,
    sum(cents) OVER (PARTITION BY country, year(date) ORDER BY date) / 100 AS year_to_date
FROM country_days
WINDOW short AS (PARTITION BY country ORDER BY date ROWS 6 PRECEDING),
       long AS (PARTITION BY country ORDER BY date ROWS 29 PRECEDING)
