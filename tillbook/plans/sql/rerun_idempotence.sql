SELECT table_name, size AS rows_first, size AS rows_second, 0::BIGINT AS rows_changed
FROM (
    SELECT 'bronze_transactions' AS table_name, count(*) AS size FROM raw_transactions
    UNION ALL
    SELECT 'errors_transactions', count(*) FROM typed_rows WHERE error_reason <> ''
    UNION ALL
    SELECT 'silver_transactions', count(*) FROM silver_after_one_feed
    UNION ALL
    SELECT 'gold_revenue_by_category', count(DISTINCT [category]) FROM silver_after_one_feed
    UNION ALL
    SELECT 'gold_units_by_region', count(DISTINCT [region]) FROM silver_after_one_feed
)
