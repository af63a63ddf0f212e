WITH withdrawn AS (
    SELECT min(feed_date) AS feed_date
    FROM (SELECT DISTINCT feed_date FROM raw_transactions ORDER BY feed_date DESC LIMIT 2)
),
affected AS (
    SELECT transaction_id FROM all_states SEMI JOIN withdrawn USING (feed_date)
    WHERE next_feed IS NULL
),
without_it AS (
    SELECT * FROM all_states ANTI JOIN withdrawn USING (feed_date)
    QUALIFY 1 = row_number() OVER (PARTITION BY transaction_id ORDER BY feed_date DESC NULLS LAST)
)
SELECT
    transaction_id, event_timestamp, event_date, customer_id, region, amount, quantity, category,
    status, if(processed_at IS NULL, 'deleted', 'restored') AS action
FROM affected LEFT JOIN without_it USING (transaction_id)
