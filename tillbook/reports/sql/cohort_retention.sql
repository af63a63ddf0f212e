WITH orders AS (
    SELECT
        *,
        date_trunc('month', min(event_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM silver_rows
    WHERE customer_id IS NOT NULL AND event_date IS NOT NULL
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM orders GROUP BY ALL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, date_trunc('month', event_date))::INT AS months_since,
    count(DISTINCT customer_id) AS active_customers,
    cohort_size,
    active_customers / cohort_size AS retention,
    round(sum(money), 2)::DOUBLE AS total_revenue
FROM orders JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
