-- Both summaries, rebuilt from all of silver after each feed.
SELECT
    as_of AS feed_date, 'revenue_by_category' AS summary, category AS label,
    round(sum(money), 2)::DOUBLE AS total_revenue, NULL::BIGINT AS total_units_sold,
    count(*) AS transaction_count
FROM silver_by_feed
GROUP BY as_of, category
UNION ALL
SELECT as_of, 'units_by_region', region, NULL, sum(quantity)::BIGINT, count(*)
FROM silver_by_feed
GROUP BY as_of, region
