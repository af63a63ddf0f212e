SELECT
    (SELECT count(*) FROM typed_rows) AS bronze_rows,
    (SELECT count(*) FROM typed_rows WHERE error_reason <> '') AS error_rows,
    count(*) AS silver_rows,
    count(DISTINCT [category]) AS revenue_categories,
    count(DISTINCT [region]) AS regions
FROM silver_after_one_feed
