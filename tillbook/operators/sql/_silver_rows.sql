-- Stored silver with its instants in UTC, and its finite amounts as exact decimals in `money`.
SELECT
    * REPLACE (
        timezone('UTC', event_timestamp) AS event_timestamp,
        timezone('UTC', processed_at) AS processed_at
    ),
    try_cast(amount::VARCHAR AS DECIMAL(38, 8)) AS money
FROM stored_silver
