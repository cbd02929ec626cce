SELECT shipment_id, order_id, shipment_status,
    coalesce(lower(shipment_status) LIKE '%rto%', false)::INT AS rto_flag,
    coalesce(lower(shipment_status) LIKE '%deliver%', false)::INT AS delivered_flag
FROM shipments
