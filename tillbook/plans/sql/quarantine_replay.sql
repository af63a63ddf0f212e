WITH released AS (
    SELECT rejected.* REPLACE (
        if(rejected.id_is_missing, known.transaction_id, rejected.transaction_id) AS transaction_id,
        if(rejected.amount_is_negative, abs(rejected.amount), rejected.amount) AS amount
    )
    FROM (
        SELECT *, row_number() OVER () AS nth FROM typed_rows WHERE error_reason <> ''
    ) AS rejected
    LEFT JOIN valid_rows AS known
        ON known.customer_id = if(rejected.id_is_missing, rejected.customer_id, NULL)
        AND known.amount = rejected.amount AND isfinite(known.amount)
        AND known.quantity = rejected.quantity
        AND known.category = rejected.category
        AND abs(epoch_us(known.event_timestamp) - epoch_us(rejected.event_timestamp))
            <= 720 * 3600000000
    WHERE (NOT rejected.amount_is_negative OR rejected.status = 'returned')
        AND (NOT rejected.id_is_missing OR known.transaction_id IS NOT NULL)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY nth
        ORDER BY
            abs(epoch_us(known.event_timestamp) - epoch_us(rejected.event_timestamp)),
            known.transaction_id
    )
),
winners AS (
    SELECT *, count(nth) OVER (PARTITION BY transaction_id) AS released_rows
    FROM (SELECT * FROM released UNION ALL BY NAME SELECT * FROM valid_rows)
    QUALIFY released_rows > 0 AND 1 = row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY
            event_timestamp DESC, amount DESC, quantity DESC, customer_id DESC, region DESC,
            category DESC, status DESC
    )
)
SELECT
    transaction_id, w.event_timestamp, w.event_date, w.customer_id, w.region, w.amount, w.quantity,
    w.category, w.status, released_rows,
    CASE
        WHEN s.processed_at IS NULL THEN 'insert'
        WHEN (w.event_timestamp, w.event_date, w.customer_id, w.region, w.amount, w.quantity,
                w.category, w.status)
            IS NOT DISTINCT FROM (s.event_timestamp, s.event_date, s.customer_id, s.region,
                s.amount, s.quantity, s.category, s.status)
            THEN 'unchanged'
        ELSE 'update'
    END AS action
FROM winners AS w LEFT JOIN silver_after_one_feed AS s USING (transaction_id)
