WITH owners AS (SELECT order_id, user_id FROM clean_orders),
happened(user_id, place, event_type, event_id, event_ts, order_id, detail, amount) AS (
    SELECT user_id, 1, 'signup', user_id, signup_ts, NULL::BIGINT, device_id, NULL::DECIMAL(18, 2) FROM current_users
    UNION SELECT user_id, 2, 'session', session_id, session_ts, NULL, device_id, NULL FROM current_sessions
    UNION SELECT user_id, 3, 'order', order_id, order_ts, order_id, recommended_action, net_amount FROM scored_orders
    UNION SELECT user_id, 4, 'payment', payment_id, payment_ts, order_id, payment_status, amount
        FROM payments JOIN owners USING (order_id)
    UNION SELECT user_id, 5, 'shipment', shipment_id, shipment_ts, order_id, shipment_status, NULL
        FROM shipments JOIN owners USING (order_id)
    UNION SELECT user_id, 6, 'refund', refund_id, refund_ts, order_id, refund_reason, refund_amount
        FROM refunds JOIN owners USING (order_id)
    UNION SELECT user_id, 7, 'review', review_id, reviewed_ts, order_id, verdict, NULL
        FROM case_reviews JOIN owners USING (order_id)
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY event_ts NULLS LAST, place, event_id) AS step,
    event_type, event_id, event_ts, order_id, strip(detail) AS detail, amount
FROM happened
WHERE user_id IN (SELECT user_id FROM scored_orders WHERE risk_band = 'High')
