WITH measured AS (
    SELECT order_id, coalesce(qty, 1) AS raw_q FROM order_items
    UNION ALL BY NAME SELECT order_id, coalesce(qty, 1) AS once_q FROM (SELECT DISTINCT * FROM order_items)
    UNION ALL BY NAME SELECT order_id, 1 AS raw_f FROM payments WHERE lower(payment_status) LIKE '%fail%'
    UNION ALL BY NAME SELECT order_id, 1 AS once_f FROM (SELECT DISTINCT * FROM payments)
        WHERE lower(payment_status) LIKE '%fail%'
    UNION ALL BY NAME SELECT order_id, refund_amount AS raw_r FROM refunds
    UNION ALL BY NAME SELECT order_id, refund_amount AS once_r FROM (SELECT DISTINCT * FROM refunds)
)
SELECT order_id, coalesce(sum(raw_q), 0)::BIGINT AS raw_qty, coalesce(sum(once_q), 0)::BIGINT AS once_qty,
    count(raw_f) AS raw_failures, count(once_f) AS once_failures,
    coalesce(sum(raw_r), 0)::DECIMAL(28, 2) AS raw_refund, coalesce(sum(once_r), 0)::DECIMAL(28, 2) AS once_refund
FROM measured
WHERE order_id IN (SELECT order_id FROM shop_orders)
GROUP BY order_id
HAVING raw_qty <> once_qty OR raw_failures <> once_failures OR raw_refund <> once_refund
