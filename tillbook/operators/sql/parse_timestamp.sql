SELECT transaction_id, raw."timestamp" AS "timestamp", event_timestamp, event_date FROM parsed_rows
