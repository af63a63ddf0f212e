SELECT
    transaction_id, event_date, amount, customer_id::BIGINT AS customer_id,
    date_trunc('month', event_date)::DATE AS event_month
FROM stored_silver
