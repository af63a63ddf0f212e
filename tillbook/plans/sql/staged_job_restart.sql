WITH feeds AS (
    SELECT feed_date, row_number() OVER (ORDER BY feed_date DESC) AS age
    FROM raw_transactions
    GROUP BY feed_date
)
SELECT 'stopped' AS phase, gold_by_feed.* EXCLUDE (feed_date)
FROM gold_by_feed JOIN feeds USING (feed_date)
WHERE age = 2
UNION ALL
SELECT 'restarted', 'revenue_by_category', category, round(sum(money), 2)::DOUBLE, NULL, count(*)
FROM final_silver
GROUP BY category
UNION ALL
SELECT 'restarted', 'units_by_region', region, NULL, sum(quantity)::BIGINT, count(*)
FROM final_silver
GROUP BY region
