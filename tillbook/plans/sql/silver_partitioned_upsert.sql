SELECT
    date_trunc('month', event_date)::DATE AS event_month,
    count(*) AS transaction_count,
    round(sum(money), 2)::DOUBLE AS total_revenue,
    sum(quantity)::BIGINT AS total_units_sold
FROM final_silver
GROUP BY event_month
