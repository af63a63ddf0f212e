WITH steps AS (
    SELECT * FROM valid_rows
    WHERE event_timestamp IS NOT NULL AND status IS NOT NULL
    QUALIFY lateness = max(lateness) OVER (PARTITION BY transaction_id, event_timestamp)
)
SELECT
    from_status,
    to_status,
    count(*) AS transition_count,
    count(DISTINCT transaction_id) AS transaction_count,
    sum(micros)::DOUBLE / count(*) / 3600000000 AS mean_hours
FROM (
    SELECT
        transaction_id,
        lag(status) OVER in_order AS from_status,
        status AS to_status,
        epoch_us(event_timestamp) - lag(epoch_us(event_timestamp)) OVER in_order AS micros
    FROM steps
    WINDOW in_order AS (PARTITION BY transaction_id ORDER BY event_timestamp)
)
WHERE from_status <> to_status
GROUP BY from_status, to_status
