SELECT
    raw.customer_id AS raw_customer_id, raw.quantity AS raw_quantity, raw.amount AS raw_amount,
    customer_id, quantity, amount
FROM parsed_rows
