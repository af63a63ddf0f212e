SELECT
    feed_date,
    if(error_reason = '', 'valid', error_reason) AS outcome,
    count(*) AS row_count,
    round(sum(money), 2)::DOUBLE AS total_amount
FROM typed_rows
GROUP BY feed_date, outcome
