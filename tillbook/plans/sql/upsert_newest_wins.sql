SELECT
    transaction_id, event_timestamp, event_date, customer_id, region, amount, quantity, category,
    status, processed_at
FROM all_states
QUALIFY 1 = row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY
        event_timestamp DESC NULLS LAST, amount DESC NULLS LAST, quantity DESC NULLS LAST,
        customer_id DESC NULLS LAST, region DESC NULLS LAST, category DESC NULLS LAST,
        status DESC NULLS LAST, feed_date NULLS FIRST
)
