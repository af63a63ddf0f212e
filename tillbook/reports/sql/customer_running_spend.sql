SELECT
    transaction_id,
    customer_id,
    row_number() OVER in_order AS order_number,
    (event_timestamp::DATE - lag(event_timestamp::DATE) OVER in_order)::INT AS days_since_previous,
    round(coalesce(sum(money) OVER in_order, 0), 2)::DOUBLE AS running_spend
FROM silver_rows
WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL
WINDOW in_order AS (PARTITION BY customer_id ORDER BY event_timestamp, transaction_id)
