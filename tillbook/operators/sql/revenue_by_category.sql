SELECT
    category,
    round(sum(money), 2)::DOUBLE AS total_revenue,
    count(*) AS transaction_count,
    rank() OVER (ORDER BY total_revenue DESC NULLS LAST)::INT AS revenue_rank
FROM latest_valid_rows
GROUP BY category
