SELECT * EXCLUDE (money) FROM silver_after_one_feed
