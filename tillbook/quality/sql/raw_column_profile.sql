SELECT
    feed_date,
    column_name,
    count(*) AS row_count,
    count(*) FILTER (text IS NULL) AS null_count,
    count(*) FILTER (trim(text, ' ') = '') AS blank_count,
    count(*) FILTER (trim(text, ' ') <> '' AND becomes_null) AS unreadable_count,
    count(DISTINCT text) AS distinct_count,
    max(length(text))::INT AS max_length
FROM (
    SELECT
        feed_date,
        unnest([
            'transaction_id', 'timestamp', 'customer_id', 'region',
            'amount', 'quantity', 'category', 'status'
        ]) AS column_name,
        unnest([
            raw.transaction_id, raw."timestamp", raw.customer_id, raw.region,
            raw.amount, raw.quantity, raw.category, raw.status
        ]) AS text,
        unnest([
            false, event_timestamp IS NULL, customer_id IS NULL, false,
            amount IS NULL, quantity IS NULL, false, false
        ]) AS becomes_null
    FROM parsed_rows
)
GROUP BY feed_date, column_name
