-- Typed rows with their `lateness`: of two versions, the later has the greater.
SELECT
    *,
    row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY
            event_timestamp NULLS FIRST, amount NULLS FIRST, quantity NULLS FIRST,
            customer_id NULLS FIRST, region NULLS FIRST, category NULLS FIRST, status NULLS FIRST
    ) AS lateness
FROM typed_rows
