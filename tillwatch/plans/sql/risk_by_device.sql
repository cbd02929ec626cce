SELECT row_number() OVER (ORDER BY avg_risk DESC, orders DESC, device_id) AS rank,
    device_id, orders, avg_risk, refund_amount, users
FROM device_patterns
