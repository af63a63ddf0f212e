SELECT
    column_name,
    spelling,
    trim(regexp_replace(lower(nfc_normalize(spelling)), '[ \t\x{A0}]+', ' ', 'g'), ' ') AS folded,
    row_count,
    first_value(spelling) OVER (PARTITION BY column_name, folded ORDER BY row_count DESC, spelling)
        AS usual_spelling
FROM (
    SELECT column_name, spelling, count(*) AS row_count
    FROM valid_rows UNPIVOT (spelling FOR column_name IN (transaction_id, region, category))
    GROUP BY column_name, spelling
)
QUALIFY count(*) OVER (PARTITION BY column_name, folded) > 1
