SELECT coupon_id, orders, refund_amount, rto, avg_risk, avg_discount, pattern_type, shipping_pincode, rto_rate,
    device_id, users, rank
FROM (
    SELECT 'coupon' AS pattern_type, * FROM coupon_patterns
    UNION ALL BY NAME SELECT 'pincode' AS pattern_type, * FROM pincode_patterns
    UNION ALL BY NAME SELECT 'device' AS pattern_type, * FROM device_patterns
)
WHERE rank <= 10
