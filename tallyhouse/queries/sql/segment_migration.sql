-- uses: silver segment_snapshots
SELECT *, customer_count / sum(customer_count) OVER (PARTITION BY from_segment) AS share
FROM (
    SELECT coalesce(old.customer_segment, 'Unscored') AS from_segment, new.customer_segment AS to_segment,
        count(*) AS customer_count, sum(new.cents - coalesce(old.cents, 0)) / 100 AS revenue_since
    FROM (SELECT * FROM segment_snapshots WHERE cutoff = (SELECT max(date) FROM silver)) AS new
    LEFT JOIN (SELECT * FROM segment_snapshots WHERE cutoff = (SELECT max(date) - 90 FROM silver)) AS old
        ON new.customer_id = old.customer_id AND new.country IS NOT DISTINCT FROM old.country
    GROUP BY 1, 2)
