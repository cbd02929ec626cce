SELECT order_id, user_id, session_id, order_ts, gross_amount, discount_amount, net_amount, payment_method, coupon_id,
    shipping_city, shipping_pincode, order_status, delivery_note, week_start, discount_pct, coupon_used_flag, cod_flag,
    payment_attempts, failed_attempts, success_attempts,
    refund_amount, refund_flag, rto_flag, delivered_flag, loss_amount, bad_outcome_flag,
    item_count, total_qty, top_category, signup_ts, home_pincode, city_tier, device_id, days_since_signup
FROM order_measures
