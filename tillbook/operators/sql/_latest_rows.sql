-- The latest version of each id, valid or not.
SELECT * FROM ranked_rows QUALIFY lateness = max(lateness) OVER (PARTITION BY transaction_id)
