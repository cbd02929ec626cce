SELECT device_id, count(*) AS device_orders_count, least(count(*), 20) / 20 AS device_reuse_score,
    count(DISTINCT o.user_id) FILTER (coupon_used_flag = 1) AS coupon_users_per_device,
    (coupon_users_per_device >= 3)::INT AS coupon_device_reuse_flag
FROM clean_orders o JOIN order_accounts USING (order_id)
GROUP BY device_id
