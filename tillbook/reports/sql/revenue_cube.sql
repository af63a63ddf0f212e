SELECT
    grouping(event_month, region, category, status)::INT AS rolled_up,
    event_month, region, category, status,
    round(sum(money), 2)::DOUBLE AS total_revenue,
    sum(quantity)::BIGINT AS total_units_sold,
    count(*) AS transaction_count
FROM (SELECT *, date_trunc('month', event_date)::DATE AS event_month FROM silver_rows)
GROUP BY CUBE (event_month, region, category, status)
HAVING count(*) > 0
