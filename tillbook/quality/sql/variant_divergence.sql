SELECT
    transaction_id,
    CASE
        WHEN d.lateness IS NULL THEN 'only_gate_first'
        WHEN g.lateness IS NULL THEN 'only_dedup_first'
        ELSE 'different_row'
    END AS difference,
    g.event_timestamp AS gate_first_timestamp,
    g.amount AS gate_first_amount,
    d.event_timestamp AS dedup_first_timestamp,
    d.amount AS dedup_first_amount
FROM latest_valid_rows AS g
FULL JOIN (SELECT * FROM latest_rows WHERE NOT id_is_missing AND (amount < 0) IS NOT TRUE) AS d
    USING (transaction_id)
WHERE g.lateness IS NULL
    OR d.lateness IS NULL
    OR (g.event_timestamp, g.customer_id, g.region, g.amount, g.quantity, g.category, g.status)
        IS DISTINCT FROM
        (d.event_timestamp, d.customer_id, d.region, d.amount, d.quantity, d.category, d.status)
