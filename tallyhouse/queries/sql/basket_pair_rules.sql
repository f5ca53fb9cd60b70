-- uses: baskets shared_baskets
SELECT code AS antecedent, other AS consequent, shared AS pair_baskets,
    shared / (SELECT count(DISTINCT invoice_no) FROM baskets) AS support,
    shared / code_baskets AS confidence,
    (shared / code_baskets) / (other_baskets / (SELECT count(DISTINCT invoice_no) FROM baskets)) AS lift
FROM shared_baskets WHERE shared >= 5 AND 5 * shared >= code_baskets
