-- All of silver as it stands after each feed `as_of`.
SELECT feeds.feed_date AS as_of, states.*
FROM (SELECT DISTINCT feed_date FROM raw_transactions) AS feeds
JOIN all_states AS states
    ON (states.feed_date > feeds.feed_date) IS NOT TRUE
    AND (states.next_feed <= feeds.feed_date) IS NOT TRUE
