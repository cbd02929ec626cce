-- Each current order, and whether any of its parcels came back.
SELECT *, EXISTS (SELECT 1 FROM shipment_status_flags s WHERE s.order_id = o.order_id AND rto_flag = 1) AS returned
FROM clean_orders o
