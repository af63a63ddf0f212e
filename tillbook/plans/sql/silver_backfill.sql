SELECT
    transaction_id, event_timestamp, event_date, customer_id, region, amount, quantity, category,
    status, feed_date::TIMESTAMP AS processed_at
FROM feed_winners
QUALIFY feed_date = max(feed_date) OVER (PARTITION BY transaction_id)
