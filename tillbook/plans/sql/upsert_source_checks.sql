WITH sources AS (
    SELECT 1 AS attempt, 'missing_column' AS outcome, count(*) AS source_rows, 0 AS repeated_ids
    FROM latest_valid_rows
    UNION ALL
    SELECT
        2, if(max(n) > 1, 'repeated_key', 'applied'), coalesce(sum(n), 0), count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM valid_rows GROUP BY transaction_id)
    UNION ALL
    SELECT 3, 'applied', count(*), 0 FROM latest_valid_rows
),
totals AS (
    SELECT false AS applied, count(*) AS size, sum(money) AS money, sum(quantity) AS units
    FROM silver_rows
    UNION ALL
    SELECT true, count(*), sum(money), sum(quantity) FROM silver_after_one_feed
)
SELECT
    attempt,
    outcome,
    source_rows::BIGINT AS source_rows,
    repeated_ids::BIGINT AS repeated_ids,
    size AS silver_rows,
    round(money, 2)::DOUBLE AS total_revenue,
    units::BIGINT AS total_units_sold
FROM sources JOIN totals ON applied = (outcome = 'applied')
