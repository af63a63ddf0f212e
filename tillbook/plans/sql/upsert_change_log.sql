SELECT
    feed_date,
    transaction_id,
    CASE
        WHEN row_number() OVER in_turn = 1 THEN 'insert'
        WHEN lag(state) OVER in_turn IS NOT DISTINCT FROM state THEN 'unchanged'
        ELSE 'update'
    END AS action,
    lag(event_timestamp) OVER in_turn AS old_event_timestamp,
    event_timestamp AS new_event_timestamp,
    lag(amount) OVER in_turn AS old_amount,
    amount AS new_amount,
    old_event_timestamp IS NOT NULL
        AND (event_timestamp >= old_event_timestamp) IS NOT TRUE AS is_stale
FROM all_states
WINDOW in_turn AS (PARTITION BY transaction_id ORDER BY feed_date NULLS FIRST)
QUALIFY feed_date IS NOT NULL
