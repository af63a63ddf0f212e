WITH feeds AS (
    SELECT feed_date, lag(feed_date) OVER (ORDER BY feed_date) AS feed_before
    FROM raw_transactions
    GROUP BY feed_date
),
months AS (
    SELECT
        as_of, date_trunc('month', event_date)::DATE AS event_month,
        count(*) AS transactions, round(sum(money), 2)::DOUBLE AS revenue
    FROM (SELECT * FROM silver_by_feed UNION ALL BY NAME SELECT * FROM silver_rows)
    WHERE event_date IS NOT NULL
    GROUP BY as_of, event_month
)
SELECT
    feed_date,
    earlier.event_month,
    earlier.transactions AS count_before,
    coalesce(later.transactions, 0) AS count_after,
    earlier.revenue AS revenue_before,
    later.revenue AS revenue_after
FROM feeds
JOIN months AS earlier ON earlier.as_of IS NOT DISTINCT FROM feed_before
LEFT JOIN months AS later ON later.as_of = feed_date AND later.event_month = earlier.event_month
WHERE count_before <> count_after OR revenue_before IS DISTINCT FROM revenue_after
