SELECT user_id, count(*) AS user_orders_count,
    sum(refund_flag)::BIGINT AS prior_refunds_count, (prior_refunds_count >= 2)::INT AS refund_history_user_flag,
    sum(coupon_used_flag)::BIGINT AS coupon_orders_user, (coupon_orders_user >= 3)::INT AS coupon_repeat_user_flag
FROM clean_orders
LEFT JOIN (SELECT order_id, sum(refund_amount) AS paid_back FROM refunds GROUP BY ALL) USING (order_id),
LATERAL (SELECT coalesce(paid_back > 0, false)::INT AS refund_flag)
WHERE user_id IS NOT NULL
GROUP BY user_id
