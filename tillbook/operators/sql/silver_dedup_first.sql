SELECT
    transaction_id, event_timestamp, event_date, customer_id, region, amount, quantity, category,
    status
FROM latest_rows
WHERE NOT id_is_missing AND (amount < 0) IS NOT TRUE
