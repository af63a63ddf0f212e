SELECT
    transaction_id, event_timestamp, event_date, customer_id, region, amount, quantity, category,
    status
FROM latest_valid_rows
