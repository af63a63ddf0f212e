SELECT
    transaction_id,
    count(*) AS row_count,
    count(DISTINCT feed_date) AS feed_count,
    count(DISTINCT state) AS version_count,
    concat_ws(
        ',',
        CASE WHEN count(DISTINCT [event_timestamp]) > 1 THEN 'event_timestamp' END,
        CASE WHEN count(DISTINCT [customer_id]) > 1 THEN 'customer_id' END,
        CASE WHEN count(DISTINCT [region]) > 1 THEN 'region' END,
        CASE WHEN count(DISTINCT [amount]) > 1 THEN 'amount' END,
        CASE WHEN count(DISTINCT [quantity]) > 1 THEN 'quantity' END,
        CASE WHEN count(DISTINCT [category]) > 1 THEN 'category' END,
        CASE WHEN count(DISTINCT [status]) > 1 THEN 'status' END
    ) AS differing_columns,
    count(DISTINCT state) FILTER (event_timestamp IS NOT DISTINCT FROM last_time) > 1 AS tied_latest
FROM (
    SELECT
        *,
        (event_timestamp, customer_id, region, amount, quantity, category, status) AS state,
        max(event_timestamp) OVER (PARTITION BY transaction_id) AS last_time
    FROM valid_rows
)
GROUP BY transaction_id
HAVING count(*) > 1
