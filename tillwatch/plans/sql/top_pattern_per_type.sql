SELECT pattern_type, coalesce(coupon_id, shipping_pincode, device_id) AS entity, orders, avg_risk, refund_amount,
    rto_rate, users
FROM patterns_summary
WHERE rank = 1
