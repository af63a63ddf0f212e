SELECT
    unnest(['during_write', 'during_commit']) AS stop_point,
    category,
    round(sum(money), 2)::DOUBLE AS total_revenue,
    count(*) AS transaction_count,
    count(DISTINCT transaction_id) AS distinct_ids
FROM silver_after_one_feed
GROUP BY category
