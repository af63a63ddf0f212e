-- Silver after every feed has been upserted in turn.
SELECT
    transaction_id, event_timestamp, event_date, customer_id, region, amount, quantity, category,
    status, processed_at, money
FROM all_states
WHERE next_feed IS NULL
