SELECT raw.*, array_to_string(faults, '; ') AS error_reason, len(faults)::INT AS fault_count
FROM (
    SELECT
        raw,
        list_filter([
            CASE WHEN id_is_missing THEN 'missing_transaction_id' END,
            CASE WHEN amount_is_negative THEN 'negative_amount' END,
            CASE WHEN isfinite(amount) IS NOT TRUE THEN 'unusable_amount' END,
            CASE WHEN event_timestamp IS NULL THEN 'unreadable_timestamp' END,
            CASE WHEN event_date > feed_date THEN 'future_event' END,
            CASE WHEN (quantity >= 1) IS NOT TRUE THEN 'bad_quantity' END
        ], lambda fault: fault IS NOT NULL) AS faults
    FROM parsed_rows
)
WHERE len(faults) > 0
