WITH refunded AS (SELECT order_id, sum(refund_amount) AS paid_back FROM refunds GROUP BY ALL),
parcels AS (
    SELECT order_id, max(rto_flag) AS returned, max(delivered_flag) AS delivered FROM shipment_status_flags GROUP BY ALL
)
SELECT order_id, coalesce(paid_back, 0)::DECIMAL(28, 2) AS refund_amount, (refund_amount > 0)::INT AS refund_flag,
    coalesce(returned, 0) AS rto_flag, coalesce(delivered, 0) AS delivered_flag,
    (refund_amount + if(cod_flag + rto_flag = 2, net_amount, 0))::DECIMAL(28, 2) AS loss_amount,
    (refund_flag + rto_flag > 0)::INT AS bad_outcome_flag
FROM clean_orders LEFT JOIN refunded USING (order_id) LEFT JOIN parcels USING (order_id)
