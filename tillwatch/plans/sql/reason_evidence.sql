SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY points DESC, signal_no)::INT AS slot,
    reason_code, points, evidence_name,
    CASE evidence_name
        WHEN 'discount_pct' THEN discount_pct
        WHEN 'coupon_orders_user' THEN coupon_orders_user
        WHEN 'coupon_users_per_device' THEN coupon_users_per_device
        WHEN 'failed_attempts' THEN failed_attempts
        WHEN 'days_since_signup' THEN days_since_signup
        WHEN 'cod_flag' THEN cod_flag
        WHEN 'pincode_rto_rate' THEN pincode_rto_rate
        WHEN 'pincode_orders_count' THEN pincode_orders_count
        WHEN 'device_orders_count' THEN device_orders_count
        WHEN 'net_amount_z' THEN net_amount_z
        WHEN 'prior_refunds_count' THEN prior_refunds_count
    END AS evidence_value
FROM signal_contributions JOIN signal_list USING (signal_no, reason_code) JOIN order_measures USING (order_id)
QUALIFY slot <= 3
