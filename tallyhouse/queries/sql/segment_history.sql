-- uses: silver segment_snapshots
SELECT customer_id, country, customer_segment,
    date_trunc('month', min(cutoff))::DATE AS from_month,
    lead(date_trunc('month', min(cutoff))::DATE) OVER (PARTITION BY customer_id, country ORDER BY min(cutoff))
        AS to_month,
    count(*) AS snapshot_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, country ORDER BY cutoff)
        - row_number() OVER (PARTITION BY customer_id, country, customer_segment ORDER BY cutoff) AS run
    FROM segment_snapshots WHERE cutoff IN (SELECT last_day(date) FROM silver))
GROUP BY customer_id, country, customer_segment, run
