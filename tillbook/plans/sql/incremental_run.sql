SELECT * EXCLUDE (money) FROM final_silver
