SELECT
    event_date::TIMESTAMP AS window_start,
    region,
    count(*) AS row_count,
    round(sum(money), 2)::DOUBLE AS total_amount
FROM valid_rows
WHERE feed_date - event_date BETWEEN 0 AND 45
GROUP BY event_date, region
