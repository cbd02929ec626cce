SELECT driver, rank, entity, orders, avg_risk, refund_amount, rto, users
FROM (
    SELECT 'payment_method' AS driver, payment_method AS entity, * FROM risk_by_payment_method
    UNION ALL BY NAME SELECT 'channel' AS driver, channel AS entity, * FROM risk_by_channel
    UNION ALL BY NAME SELECT 'device' AS driver, device_id AS entity, * FROM risk_by_device
    UNION ALL BY NAME SELECT 'coupon' AS driver, coupon_id AS entity, * EXCLUDE (rto) FROM coupon_patterns
)
WHERE rank <= 50
