-- Every state that silver is given for an id: its stored row, without a feed, and each feed's.
SELECT
    *,
    (event_timestamp, event_date, customer_id, region, amount, quantity, category, status) AS state,
    lead(feed_date) OVER (PARTITION BY transaction_id ORDER BY feed_date NULLS FIRST) AS next_feed
FROM (
    SELECT * FROM silver_rows
    UNION ALL BY NAME
    SELECT *, feed_date::TIMESTAMP AS processed_at FROM feed_winners
)
