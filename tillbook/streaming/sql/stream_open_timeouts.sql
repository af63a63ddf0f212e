SELECT
    transaction_id,
    opened_at,
    min(event_timestamp)
        FILTER (status IN ('settled', 'voided', 'returned') AND event_timestamp >= opened_at)
        AS closed_at
FROM (
    SELECT
        *,
        min(event_timestamp) FILTER (status = 'open') OVER (PARTITION BY transaction_id)
            AS opened_at
    FROM valid_rows
)
WHERE opened_at + INTERVAL 168 HOURS < (SELECT max(feed_date)::TIMESTAMP FROM raw_transactions)
GROUP BY transaction_id, opened_at
HAVING (closed_at <= opened_at + INTERVAL 168 HOURS) IS NOT TRUE
