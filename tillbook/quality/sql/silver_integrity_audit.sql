WITH verdicts AS (
    SELECT MAP {
        'valid_transaction_id': trim(transaction_id, ' ') <> '',
        'non_negative_amount': (amount < 0) IS NOT TRUE,
        'amount_in_whole_cents': (money <> round(money, 2)) IS NOT TRUE,
        'date_matches_timestamp': event_date IS NOT DISTINCT FROM event_timestamp::DATE,
        'trimmed_region': region IS NOT DISTINCT FROM trim(region, ' '),
        'trimmed_category': category IS NOT DISTINCT FROM trim(category, ' '),
        'normalized_status': status IS NOT DISTINCT FROM lower(trim(status, ' ')),
        'finite_amount': isfinite(amount) IS NOT FALSE,
        'processed_after_event': event_timestamp IS NULL OR event_timestamp <= processed_at,
        'unique_transaction_id': count(*) OVER (PARTITION BY transaction_id) = 1
    } AS meets
    FROM silver_rows
)
SELECT
    expectation,
    (SELECT count(*) FROM verdicts WHERE meets[expectation]) AS passed_rows,
    (SELECT count(*) FROM verdicts WHERE meets[expectation] IS NOT TRUE) AS failed_rows
FROM unnest([
    'valid_transaction_id', 'non_negative_amount', 'amount_in_whole_cents',
    'date_matches_timestamp', 'trimmed_region', 'trimmed_category', 'normalized_status',
    'finite_amount', 'processed_after_event', 'unique_transaction_id'
]) AS names(expectation)
