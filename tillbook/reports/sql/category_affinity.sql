WITH bought AS (
    SELECT customer_id, category, count(*) OVER (PARTITION BY category) AS customers
    FROM stored_silver
    WHERE customer_id IS NOT NULL AND category IS NOT NULL
    GROUP BY customer_id, category
)
SELECT
    a.category AS category_a,
    b.category AS category_b,
    a.customers AS customers_a,
    b.customers AS customers_b,
    count(*) AS customers_both,
    count(*) * (SELECT count(DISTINCT customer_id) FROM bought) / (a.customers * b.customers)
        AS lift
FROM bought AS a
JOIN bought AS b ON a.customer_id = b.customer_id AND a.category < b.category
GROUP BY a.category, b.category, a.customers, b.customers
