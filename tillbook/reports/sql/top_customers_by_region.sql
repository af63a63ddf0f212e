SELECT
    region,
    (row_number() OVER (PARTITION BY region ORDER BY round(sum(money), 2) DESC, customer_id))::INT
        AS "position",
    customer_id,
    round(sum(money), 2)::DOUBLE AS total_revenue,
    count(*) AS transaction_count
FROM silver_rows
WHERE customer_id IS NOT NULL AND isfinite(amount)
GROUP BY region, customer_id
QUALIFY "position" <= 10
