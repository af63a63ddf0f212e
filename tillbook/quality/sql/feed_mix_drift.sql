WITH fed AS (
    SELECT
        feed_date, dimension, label, count(*) AS size,
        count(*) / sum(count(*)) OVER (PARTITION BY feed_date, dimension) AS share
    FROM feed_winners UNPIVOT INCLUDE NULLS (label FOR dimension IN (region, category, status))
    GROUP BY feed_date, dimension, label
),
usual AS (
    SELECT dimension, label, count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS usual_share
    FROM stored_silver UNPIVOT INCLUDE NULLS (label FOR dimension IN (region, category, status))
    GROUP BY dimension, label
),
compared AS (
    SELECT
        feed_date, dimension,
        sum(size) AS size, sum(share) AS share, sum(usual_share) AS usual_share
    FROM (
        SELECT * FROM fed
        UNION ALL BY NAME
        SELECT * FROM usual JOIN (SELECT DISTINCT feed_date, dimension FROM fed) USING (dimension)
    )
    GROUP BY feed_date, dimension, label
)
SELECT
    feed_date,
    dimension,
    CASE WHEN count(usual_share) > 0
        THEN sum(abs(coalesce(share, 0) - coalesce(usual_share, 0))) / 2
    END AS distance,
    count(*) FILTER (usual_share IS NULL) AS new_labels,
    coalesce(sum(size) FILTER (usual_share IS NULL), 0)::BIGINT AS new_label_rows
FROM compared
GROUP BY feed_date, dimension
