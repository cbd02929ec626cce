SELECT order_id, user_id, order_ts, net_amount, payment_method, coupon_id, shipping_pincode, ingested_at,
    min(load_no) OVER (PARTITION BY order_id) AS first_load, load_no AS last_load
FROM (
    SELECT *, CASE WHEN ingested_at < '2025-01-01' THEN 1 WHEN ingested_at < '2025-02-01' THEN 2
                   WHEN ingested_at < '2025-03-01' THEN 3 ELSE 4 END AS load_no
    FROM order_versions
)
QUALIFY recency = 1
