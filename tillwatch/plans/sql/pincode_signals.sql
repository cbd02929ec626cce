SELECT shipping_pincode, count(*) AS pincode_orders_count, least(count(*), 20) / 20 AS pincode_reuse_score,
    count(returned.order_id) / count(*) AS pincode_rto_rate,
    (4 * count(returned.order_id) >= count(*))::INT AS high_rto_pincode_flag
FROM clean_orders
LEFT JOIN (SELECT DISTINCT order_id FROM shipment_status_flags WHERE rto_flag = 1) returned USING (order_id)
GROUP BY shipping_pincode
