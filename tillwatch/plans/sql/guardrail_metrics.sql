SELECT sessions, orders, coalesce(orders / nullif(sessions, 0), 0) AS conversion_rate,
    coalesce(COLUMNS(* EXCLUDE (sessions, orders)), 0)
FROM (
    SELECT (SELECT count(DISTINCT session_id) FROM shop_sessions) AS sessions, count(*) AS orders,
        avg(coalesce(lower(order_status) LIKE '%cancel%', false)::INT) AS cancellation_rate,
        sum(success_attempts) / nullif(sum(payment_attempts), 0) AS payment_success_rate,
        avg(net_amount) AS avg_order_value,
        (SELECT avg(refund_history_user_flag) FROM user_signals) AS repeat_refund_user_rate,
        avg((disputed.order_id IS NOT NULL)::INT) AS dispute_rate
    FROM clean_orders
    JOIN order_payments USING (order_id)
    LEFT JOIN (SELECT DISTINCT order_id FROM refunds WHERE refund_status ILIKE '%disput%') disputed USING (order_id)
)
