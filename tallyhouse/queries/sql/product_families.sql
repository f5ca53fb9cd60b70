-- uses: baskets shared_baskets
WITH RECURSIVE links AS (
    SELECT code, other FROM shared_baskets WHERE shared >= 3 AND 5 * shared >= code_baskets + other_baskets - shared
), reachable AS (
    SELECT DISTINCT stock_code, stock_code AS reached FROM baskets
    UNION
    SELECT stock_code, other FROM reachable JOIN links ON reached = code
)
SELECT stock_code, min(reached) AS family_code, count(*) AS family_size,
    (SELECT count(*) FROM links WHERE code = stock_code) AS link_count
FROM reachable GROUP BY stock_code
