-- Silver after an upsert of the whole archive as a single feed.
SELECT
    transaction_id, event_timestamp, event_date, customer_id, region, amount, quantity, category,
    status, TIMESTAMP '2026-07-02' AS processed_at, money
FROM latest_valid_rows
UNION ALL BY NAME
SELECT * FROM silver_rows ANTI JOIN latest_valid_rows USING (transaction_id)
