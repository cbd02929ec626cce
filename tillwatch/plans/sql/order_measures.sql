-- Each order with all its measures and signals.
SELECT *
FROM clean_orders
JOIN (SELECT * EXCLUDE (user_id) FROM order_accounts) USING (order_id)
JOIN order_baskets USING (order_id)
JOIN order_payments USING (order_id)
JOIN order_outcomes USING (order_id)
JOIN (SELECT order_id, net_amount_z, value_outlier_flag FROM value_outliers) USING (order_id)
JOIN (
    SELECT order_id, coalesce(COLUMNS(s.* EXCLUDE (user_id)), 0)
    FROM clean_orders o LEFT JOIN user_signals s ON o.user_id = s.user_id
) USING (order_id)
JOIN device_signals USING (device_id)
JOIN pincode_signals USING (shipping_pincode)
