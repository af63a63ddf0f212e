SELECT * EXCLUDE (feed_date), min(feed_date) AS first_feed_date FROM raw_transactions GROUP BY ALL
