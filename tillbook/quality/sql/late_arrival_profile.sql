SELECT
    delay_days,
    count(*) AS event_count,
    sum(count(*)) OVER (ORDER BY delay_days) / sum(count(*)) OVER () AS arrived_share
FROM (
    SELECT (min(feed_date) - event_date)::INT AS delay_days
    FROM valid_rows
    WHERE event_timestamp IS NOT NULL
    GROUP BY transaction_id, event_timestamp, event_date
)
GROUP BY delay_days
