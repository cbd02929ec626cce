SELECT order_id, signal_no, reason_code, signal_value, round(weight * signal_value, 1) AS points
FROM (
    SELECT order_id, unnest(range(1, 14))::INT AS signal_no,
        unnest([high_discount_flag, 0, coupon_repeat_user_flag, coupon_device_reuse_flag, payment_failed_attempts_score,
                new_user_flag, new_user_plus_coupon, cod_flag, high_rto_pincode_flag, pincode_reuse_score,
                device_reuse_score, value_outlier_flag, refund_history_user_flag]) AS signal_value
    FROM order_measures
) JOIN signal_list USING (signal_no)
WHERE signal_value > 0
