SELECT * FROM gold_by_feed
