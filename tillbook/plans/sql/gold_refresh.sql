SELECT
    'revenue_by_category' AS summary, category AS label,
    round(sum(money), 2)::DOUBLE AS total_revenue, NULL::BIGINT AS total_units_sold,
    count(*) AS transaction_count
FROM silver_rows
GROUP BY category
UNION ALL
SELECT 'units_by_region', region, NULL, sum(quantity)::BIGINT, count(*)
FROM silver_rows
GROUP BY region
