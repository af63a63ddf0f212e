WITH before_the_newest_feed AS (
    SELECT * FROM all_states, (SELECT max(feed_date) AS newest FROM raw_transactions)
    WHERE (feed_date >= newest) IS NOT TRUE AND (next_feed < newest) IS NOT TRUE
)
SELECT
    phase,
    processed_at,
    count(*) AS transaction_count,
    count(DISTINCT transaction_id) AS distinct_ids,
    round(sum(money), 2)::DOUBLE AS total_revenue,
    sum(quantity)::BIGINT AS total_units_sold
FROM (
    SELECT unnest(['before', 'compacted']) AS phase, * FROM before_the_newest_feed
    UNION ALL BY NAME
    SELECT 'upserted' AS phase, * FROM final_silver
)
GROUP BY phase, processed_at
