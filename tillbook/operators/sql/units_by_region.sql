SELECT
    region,
    sum(quantity)::BIGINT AS total_units_sold,
    count(*) AS transaction_count,
    rank() OVER (ORDER BY total_units_sold DESC NULLS LAST)::INT AS units_rank
FROM latest_valid_rows
GROUP BY region
