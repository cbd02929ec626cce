SELECT * EXCLUDE (ingested_at, recency) FROM order_versions WHERE recency = 1
