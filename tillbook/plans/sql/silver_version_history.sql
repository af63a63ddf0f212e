SELECT
    transaction_id, event_timestamp, event_date, customer_id, region, amount, quantity, category,
    status,
    (row_number() OVER in_turn)::INT AS version,
    feed_date AS valid_from,
    lead(feed_date) OVER in_turn AS valid_to
FROM (
    SELECT * FROM all_states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY transaction_id ORDER BY feed_date NULLS FIRST)
)
WINDOW in_turn AS (PARTITION BY transaction_id ORDER BY feed_date NULLS FIRST)
