SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS monetary_score
FROM (
    SELECT
        customer_id,
        (DATE '2026-01-01' - max(event_date))::INT AS recency_days,
        count(*) AS frequency,
        round(coalesce(sum(money), 0), 2)::DOUBLE AS monetary
    FROM silver_rows
    WHERE customer_id IS NOT NULL AND event_date < DATE '2026-01-01'
    GROUP BY customer_id
)
