WITH days AS (
    SELECT category, event_date, count(*) AS transaction_count, sum(money) AS money
    FROM silver_rows
    WHERE event_date IS NOT NULL
    GROUP BY category, event_date
)
SELECT
    today.category,
    today.event_date,
    today.transaction_count,
    round(today.money, 2)::DOUBLE AS total_revenue,
    round(sum(past.money) FILTER (today.event_date - past.event_date < 7), 2)::DOUBLE
        AS revenue_7_days,
    round(sum(past.money) FILTER (month(past.event_date) = month(today.event_date)), 2)::DOUBLE
        AS revenue_month_to_date,
    round(sum(past.money) FILTER (today.event_date - past.event_date = 7), 2)::DOUBLE
        AS revenue_week_before
FROM days AS today
JOIN days AS past
    ON past.category IS NOT DISTINCT FROM today.category
    AND today.event_date - past.event_date BETWEEN 0 AND 30
GROUP BY today.category, today.event_date, today.transaction_count, today.money
