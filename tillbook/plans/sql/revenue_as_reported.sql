SELECT category, round(sum(money), 2)::DOUBLE AS total_revenue, count(*) AS transaction_count
FROM (
    SELECT * FROM all_states
    WHERE feed_date IS NULL OR feed_date < (SELECT max(feed_date) FROM raw_transactions)
    QUALIFY 1 = row_number() OVER (PARTITION BY transaction_id ORDER BY feed_date DESC NULLS LAST)
)
GROUP BY category
