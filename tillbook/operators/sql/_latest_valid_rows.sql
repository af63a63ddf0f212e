-- The latest valid version of each id.
SELECT * FROM valid_rows QUALIFY lateness = max(lateness) OVER (PARTITION BY transaction_id)
