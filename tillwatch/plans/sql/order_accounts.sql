SELECT order_id, user_id, signup_ts, home_pincode, city_tier, coalesce(device_id, 'unknown') AS device_id,
    coalesce(floor((epoch_us(order_ts) - epoch_us(signup_ts)) / 86400000000), 9999)::BIGINT AS days_since_signup,
    (days_since_signup <= 7)::INT AS new_user_flag,
    new_user_flag * coupon_used_flag AS new_user_plus_coupon
FROM clean_orders LEFT JOIN current_users USING (user_id)
