-- The series in which lasting shifts are looked for: each week's orders and hits per entity and rate.
SELECT entity_type, entity, metric, week_start, count(*) AS orders, sum(hit)::BIGINT AS hits
FROM (
    SELECT *, unnest(['refund_rate', 'rto_rate', 'coupon_rate']) AS metric,
        unnest([refund_flag, rto_flag, coupon_used_flag]) AS hit
    FROM (
        SELECT *, unnest(['shop', 'coupon', 'pincode']) AS entity_type,
            unnest(['all', coupon_id, shipping_pincode]) AS entity
        FROM clean_orders JOIN order_outcomes USING (order_id)
    )
)
WHERE week_start IS NOT NULL AND (entity_type, metric) != ('coupon', 'coupon_rate')
GROUP BY ALL
