-- Every row typed. `money` is its amount as an exact decimal, and null unless that is finite.
SELECT * EXCLUDE (raw), try_cast(amount::VARCHAR AS DECIMAL(38, 8)) AS money
FROM parsed_rows
