SELECT order_id, user_id, session_id, order_ts, gross_amount, discount_amount, net_amount, payment_method, coupon_id,
    shipping_city, shipping_pincode, order_status, delivery_note, week_start, discount_pct, coupon_used_flag, cod_flag,
    item_count, total_qty, top_category, payment_attempts, failed_attempts, success_attempts,
    refund_amount, refund_flag, rto_flag, delivered_flag, loss_amount, bad_outcome_flag,
    signup_ts, home_pincode, city_tier, device_id, days_since_signup,
    user_id_session, session_ts, channel, device, device_id_session, landing_page,
    user_orders_count, prior_refunds_count, coupon_orders_user, device_orders_count, coupon_users_per_device,
    pincode_orders_count, pincode_rto_rate, net_amount_z,
    high_discount_flag, coupon_repeat_user_flag, coupon_device_reuse_flag, payment_failed_attempts_score, new_user_flag,
    new_user_plus_coupon, high_rto_pincode_flag, pincode_reuse_score, device_reuse_score, value_outlier_flag,
    refund_history_user_flag, coupon_discount_pct,
    risk_score, risk_band, reason_1, reason_2, reason_3, recommended_action
FROM scored_orders
JOIN (SELECT * EXCLUDE (session_id) FROM order_sessions) USING (order_id)
LEFT JOIN coupon_dimension USING (coupon_id)
