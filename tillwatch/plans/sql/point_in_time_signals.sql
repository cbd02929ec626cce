WITH timed AS MATERIALIZED (
    SELECT o.order_id, o.order_ts, o.user_id, a.device_id, o.shipping_pincode, o.coupon_used_flag,
        (SELECT min(refund_ts) FROM refunds r WHERE r.order_id = o.order_id AND refund_amount > 0) AS refunded_at,
        (SELECT min(shipment_ts) FROM shipments s WHERE s.order_id = o.order_id AND lower(shipment_status) LIKE '%rto%')
            AS returned_at
    FROM clean_orders o JOIN order_accounts a USING (order_id)
    WHERE o.order_ts IS NOT NULL
),
by_device AS (
    SELECT o.order_id, count(*) AS device_orders_count,
        count(DISTINCT h.user_id) FILTER (h.coupon_used_flag = 1) AS coupon_users_per_device
    FROM timed o JOIN timed h ON h.device_id = o.device_id AND h.order_ts <= o.order_ts GROUP BY ALL
),
by_pincode AS (
    SELECT o.order_id, count(*) AS pincode_orders_count,
        count(*) FILTER (h.returned_at <= o.order_ts) / count(*) AS pincode_rto_rate
    FROM timed o JOIN timed h ON h.shipping_pincode = o.shipping_pincode AND h.order_ts <= o.order_ts GROUP BY ALL
),
by_user AS (
    SELECT o.order_id, count(*) FILTER (h.coupon_used_flag = 1) AS coupon_orders_user,
        count(*) FILTER (h.refunded_at <= o.order_ts) AS prior_refunds_count
    FROM timed o LEFT JOIN timed h ON h.user_id = o.user_id AND h.order_ts <= o.order_ts GROUP BY ALL
)
SELECT order_id, device_orders_count, pincode_orders_count, coupon_orders_user, coupon_users_per_device,
    prior_refunds_count, pincode_rto_rate
FROM by_device JOIN by_pincode USING (order_id) JOIN by_user USING (order_id)
