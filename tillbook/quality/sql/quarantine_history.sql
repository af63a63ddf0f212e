SELECT
    feed_date,
    error_reason,
    count(*) AS error_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY feed_date) AS error_share,
    (sum(count(*)) OVER (PARTITION BY error_reason ORDER BY feed_date))::BIGINT AS errors_to_date
FROM typed_rows
GROUP BY feed_date, error_reason
QUALIFY error_reason <> ''
