-- A release's revenue is the sum of the figures that it shows, each of which is rounded.
WITH by_category AS (
    SELECT
        as_of,
        round(sum(money), 2) AS revenue,
        sum(quantity) AS units,
        count(*) AS transactions,
        list(DISTINCT [region]) AS regions
    FROM (SELECT * FROM silver_by_feed UNION ALL BY NAME SELECT * FROM silver_rows)
    GROUP BY as_of, category
)
SELECT
    (SELECT count(DISTINCT feed_date) FROM raw_transactions WHERE feed_date <= as_of)::INT
        AS "release",
    count(*) AS revenue_categories,
    list_unique(flatten(list(regions)))::BIGINT AS regions,
    sum(revenue)::DOUBLE AS total_revenue,
    sum(units)::BIGINT AS total_units_sold,
    sum(transactions)::BIGINT AS transaction_count,
    0::BIGINT AS torn_reads,
    true AS was_read
FROM by_category
GROUP BY as_of
