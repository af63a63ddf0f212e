WITH prices AS (
    SELECT transaction_id, category, amount / quantity AS unit_price
    FROM stored_silver
    WHERE isfinite(amount) AND amount > 0 AND quantity > 0
),
medians AS (
    SELECT category, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM prices
    GROUP BY category
)
SELECT prices.*, median_price, if(unit_price > median_price, 'high', 'low') AS direction
FROM prices JOIN medians ON prices.category IS NOT DISTINCT FROM medians.category
WHERE unit_price > median_price * 10 OR unit_price < median_price / 10
