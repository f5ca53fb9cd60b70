-- uses: silver segment_codes
-- The customer table computed anew up to every month's end, the latest day, and 90 days before it.
WITH cutoffs AS (
    SELECT last_day(date) AS cutoff FROM silver UNION SELECT unnest([max(date), max(date) - 90]) FROM silver
), measures AS (
    SELECT cutoff, customer_id, country,
        max(date) AS last_date, count(DISTINCT invoice_no) AS invoices, sum(cents) AS cents
    FROM silver JOIN cutoffs ON date <= cutoff
    WHERE cents > 0 GROUP BY 1, 2, 3 HAVING invoices > 0
), scored AS (
    SELECT *, format('{}{}{}',
        6 - ntile(5) OVER (PARTITION BY cutoff ORDER BY last_date DESC, customer_id, country NULLS LAST),
        ntile(5) OVER (PARTITION BY cutoff ORDER BY invoices DESC, customer_id, country NULLS LAST),
        ntile(5) OVER (PARTITION BY cutoff ORDER BY cents DESC, customer_id, country NULLS LAST)) AS rfm_score
    FROM measures
)
SELECT cutoff, customer_id, country, cents, coalesce(segment, 'Others') AS customer_segment
FROM scored LEFT JOIN segment_codes USING (rfm_score)
