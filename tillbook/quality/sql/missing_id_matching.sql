SELECT
    orphan.feed_date, orphan.event_timestamp,
    orphan.customer_id, orphan.amount, orphan.quantity, orphan.category,
    known.transaction_id AS suggested_id,
    abs(epoch_us(known.event_timestamp) - epoch_us(orphan.event_timestamp)) AS gap_micros
FROM (SELECT *, row_number() OVER () AS nth FROM typed_rows WHERE id_is_missing) AS orphan
LEFT JOIN valid_rows AS known
    ON known.customer_id = orphan.customer_id
    AND known.amount = orphan.amount AND isfinite(known.amount)
    AND known.quantity = orphan.quantity
    AND known.category = orphan.category
    AND abs(epoch_us(known.event_timestamp) - epoch_us(orphan.event_timestamp)) <= 720 * 3600000000
QUALIFY 1 = row_number() OVER (PARTITION BY nth ORDER BY gap_micros, suggested_id)
