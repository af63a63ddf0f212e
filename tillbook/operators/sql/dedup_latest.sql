SELECT
    transaction_id, event_timestamp, event_date, customer_id, region, amount, quantity, category,
    status, lateness AS version_count
FROM latest_rows
