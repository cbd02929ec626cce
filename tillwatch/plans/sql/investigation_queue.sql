SELECT row_number() OVER (ORDER BY risk_score DESC, net_amount DESC, order_id) AS rank,
    order_id, user_id, order_ts, net_amount, payment_method, coupon_id, shipping_pincode,
    risk_score, risk_band, reason_1, reason_2, reason_3, recommended_action,
    discount_pct, failed_attempts, device_orders_count, pincode_orders_count, days_since_signup, prior_refunds_count
FROM scored_orders
