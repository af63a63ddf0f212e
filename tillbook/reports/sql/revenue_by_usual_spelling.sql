WITH spellings AS (
    SELECT
        category,
        trim(regexp_replace(lower(nfc_normalize(category)), '[ \t\x{a0}]+', ' ', 'g'), ' ') AS folded,
        count(*) AS transactions,
        sum(money) AS revenue,
        row_number() OVER (PARTITION BY folded ORDER BY transactions DESC, category) AS place
    FROM silver_rows
    GROUP BY category
)
SELECT
    any_value(category) FILTER (place = 1) AS category,
    count(*) AS spelling_count,
    round(sum(revenue), 2)::DOUBLE AS total_revenue,
    round(coalesce(sum(revenue) FILTER (place > 1), 0), 2)::DOUBLE AS misspelt_revenue,
    sum(transactions)::BIGINT AS transaction_count
FROM spellings
GROUP BY folded
