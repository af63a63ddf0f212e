WITH rejected AS (
    SELECT transaction_id, count(*) AS rejected_rows, max(feed_date) AS last_rejected_feed
    FROM typed_rows
    WHERE amount_is_negative AND NOT id_is_missing
    GROUP BY transaction_id
)
SELECT
    transaction_id,
    rejected_rows,
    last_rejected_feed,
    min(feed_date) FILTER (feed_date > last_rejected_feed) AS resent_feed,
    CASE
        WHEN resent_feed IS NOT NULL THEN 'resent'
        WHEN count(feed_date) + count(processed_at) > 0 THEN 'other_version'
        ELSE 'absent'
    END AS outcome
FROM rejected
LEFT JOIN valid_rows USING (transaction_id)
LEFT JOIN stored_silver USING (transaction_id)
GROUP BY transaction_id, rejected_rows, last_rejected_feed
