SELECT
    feed_date,
    count(*) AS bronze_rows,
    count(*) FILTER (fate = 'error') AS error_rows,
    count(*) FILTER (fate = 'superseded') AS superseded_rows,
    count(*) FILTER (fate = 'upserted') AS upserted_rows,
    round(coalesce(sum(money), 0), 2)::DOUBLE AS bronze_amount,
    round(coalesce(sum(money) FILTER (fate = 'error'), 0), 2)::DOUBLE AS error_amount,
    round(coalesce(sum(money) FILTER (fate = 'superseded'), 0), 2)::DOUBLE AS superseded_amount,
    round(coalesce(sum(money) FILTER (fate = 'upserted'), 0), 2)::DOUBLE AS upserted_amount
FROM (
    SELECT
        *,
        CASE
            WHEN error_reason <> '' THEN 'error'
            WHEN lateness = max(lateness) OVER rivals THEN 'upserted'
            ELSE 'superseded'
        END AS fate
    FROM ranked_rows
    WINDOW rivals AS (PARTITION BY transaction_id, feed_date, error_reason)
)
GROUP BY feed_date
