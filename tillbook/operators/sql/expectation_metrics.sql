SELECT
    'valid_transaction_id' AS expectation,
    count(*) FILTER (NOT id_is_missing) AS passed_rows,
    count(*) FILTER (id_is_missing) AS failed_rows
FROM latest_rows
UNION ALL
SELECT
    'non_negative_amount', count(*) FILTER ((amount < 0) IS NOT TRUE), count(*) FILTER (amount < 0)
FROM latest_rows
