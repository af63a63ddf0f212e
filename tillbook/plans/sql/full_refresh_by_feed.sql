WITH marked AS (
    SELECT
        *,
        lateness = max(lateness) OVER (PARTITION BY transaction_id, feed_date)
            AND NOT id_is_missing AND (amount < 0) IS NOT TRUE AS in_silver
    FROM ranked_rows
)
SELECT
    feed_date,
    unnest([
        'bronze_transactions', 'errors_transactions', 'silver_transactions',
        'gold_revenue_by_category', 'gold_units_by_region'
    ]) AS table_name,
    unnest(['bronze', 'quarantine', 'silver', 'gold', 'gold']) AS quality,
    unnest([
        count(*),
        count(*) FILTER (error_reason <> ''),
        count(*) FILTER (in_silver),
        count(DISTINCT [category]) FILTER (in_silver),
        count(DISTINCT [region]) FILTER (in_silver)
    ]) AS row_count
FROM marked
GROUP BY feed_date
