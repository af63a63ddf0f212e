-- The latest valid version of each id within each feed.
SELECT * FROM valid_rows
QUALIFY lateness = max(lateness) OVER (PARTITION BY transaction_id, feed_date)
