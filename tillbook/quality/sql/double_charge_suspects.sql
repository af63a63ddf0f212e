WITH marked AS (
    SELECT
        *,
        (customer_id, category, quantity, amount) AS basket,
        (event_timestamp - lag(event_timestamp) OVER in_order <= INTERVAL 300 SECONDS) IS NOT TRUE
            AS opens_burst
    FROM silver_rows
    WHERE customer_id IS NOT NULL AND category IS NOT NULL AND quantity IS NOT NULL
        AND event_timestamp IS NOT NULL AND isfinite(amount) AND amount > 0
    WINDOW in_order AS (
        PARTITION BY customer_id, category, quantity, amount
        ORDER BY event_timestamp, transaction_id
    )
),
numbered AS (
    SELECT *, sum(opens_burst::INT) OVER in_order AS nth
    FROM marked
    WINDOW in_order AS (PARTITION BY basket ORDER BY event_timestamp, transaction_id)
)
SELECT
    transaction_id,
    customer_id,
    amount,
    first_value(transaction_id) OVER (burst ORDER BY event_timestamp, transaction_id) AS first_id,
    count(*) OVER burst AS burst_size
FROM numbered
WINDOW burst AS (PARTITION BY basket, nth)
QUALIFY NOT opens_burst
