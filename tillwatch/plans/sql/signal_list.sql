-- The signals with their standard and memo weights, and the measure behind each.
SELECT * FROM (VALUES
    (1, 'HIGH_DISCOUNT', 14, 12, 'discount_pct'),
    (2, 'DISCOUNT_SEVERITY', 12, 10, 'discount_pct'),
    (3, 'COUPON_REPEAT_USER', 12, 10, 'coupon_orders_user'),
    (4, 'COUPON_DEVICE_REUSE', 14, 12, 'coupon_users_per_device'),
    (5, 'PAYMENT_FAIL_SPIKE', 20, 18, 'failed_attempts'),
    (6, 'NEW_USER', 8, 8, 'days_since_signup'),
    (7, 'NEW_USER_COUPON', 12, 10, 'days_since_signup'),
    (8, 'COD_ORDER', 6, 6, 'cod_flag'),
    (9, 'HIGH_RTO_PINCODE', 14, 12, 'pincode_rto_rate'),
    (10, 'PINCODE_REUSE', 12, 10, 'pincode_orders_count'),
    (11, 'DEVICE_REUSE', 14, 12, 'device_orders_count'),
    (12, 'VALUE_OUTLIER', 8, 8, 'net_amount_z'),
    (13, 'REFUND_HISTORY', 12, 10, 'prior_refunds_count')
) signals(signal_no, reason_code, weight, memo_weight, evidence_name)
