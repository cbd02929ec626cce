SELECT * FROM fact_orders_enriched ORDER BY order_ts NULLS LAST, order_id LIMIT 2000
