WITH newest_feed AS (
    SELECT * FROM typed_rows QUALIFY feed_date = max(feed_date) OVER ()
),
facts AS (
    SELECT
        count(*) AS size,
        count(DISTINCT [region]) AS regions,
        round(sum(money), 2)::DOUBLE AS revenue,
        sum(quantity)::BIGINT AS units
    FROM final_silver
),
by_category AS (
    SELECT round(sum(money), 2) AS revenue FROM final_silver GROUP BY category
)
SELECT
    'sales_facts' AS table_name,
    (SELECT count(*) FROM stored_silver) AS rows_before,
    size AS rows_after,
    revenue AS total_revenue,
    units AS total_units_sold
FROM facts
UNION ALL
SELECT 'sales_raw', NULL, count(*), NULL, NULL FROM newest_feed
UNION ALL
SELECT 'sales_rejects', (SELECT count(*) FROM raw_transactions), count(*), NULL, NULL
FROM newest_feed WHERE error_reason <> ''
UNION ALL
SELECT 'sales_revenue', NULL, count(*), sum(revenue)::DOUBLE, NULL FROM by_category
UNION ALL
SELECT 'sales_units', NULL, regions, NULL, units FROM facts
