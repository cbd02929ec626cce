WITH charges AS (
    SELECT order_id, coalesce(sum(amount), 0) AS paid, count(amount) < count(*) AS blind_charge
    FROM (SELECT DISTINCT * FROM payments) WHERE lower(strip(payment_status)) = 'success' GROUP BY order_id
),
payouts AS (
    SELECT order_id, coalesce(sum(refund_amount), 0) AS refunded, count(refund_amount) < count(*) AS blind_payout
    FROM (SELECT DISTINCT * FROM refunds) WHERE lower(strip(refund_status)) = 'paid_out' GROUP BY order_id
),
settled AS (
    SELECT *, coalesce(order_id IN (SELECT order_id FROM shipments), false) AS shipped,
        lower(strip(payment_method)) NOT IN ('cod', '') AS prepaid, if(net_amount < 0, 0, net_amount) AS due
    FROM shop_orders LEFT JOIN charges USING (order_id) LEFT JOIN payouts USING (order_id)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_ts DESC NULLS FIRST, ingested_at DESC) = 1
)
SELECT order_id, user_id, exception, amount::DECIMAL(28, 2) AS amount
FROM (
    SELECT *, 'OVERCHARGED' AS exception, paid - due AS amount FROM settled
        WHERE paid > due
    UNION ALL SELECT *, 'SHIPPED_UNPAID', due FROM settled
        WHERE shipped AND prepaid AND paid IS NULL AND due IS DISTINCT FROM 0
    UNION ALL SELECT *, 'SHIPPED_UNDERPAID', due - paid FROM settled
        WHERE shipped AND prepaid AND paid < due AND NOT blind_charge
    UNION ALL SELECT *, 'SHIPPED_CANCELLED', due FROM settled
        WHERE shipped AND order_status ILIKE '%cancel%' AND due IS DISTINCT FROM 0
    UNION ALL SELECT *, 'REFUND_ABOVE_VALUE', refunded - greatest(due, paid) FROM settled
        WHERE due IS NOT NULL AND refunded > greatest(due, paid) AND NOT blind_payout AND blind_charge IS NOT TRUE
    UNION ALL SELECT *, 'UNKNOWN_ORDER_VALUE', NULL FROM settled
        WHERE due IS NULL AND (shipped OR coalesce(paid, refunded) IS NOT NULL)
    UNION ALL SELECT *, 'UNKNOWN_PAYMENT_AMOUNT', NULL FROM settled WHERE blind_charge
    UNION ALL SELECT *, 'UNKNOWN_REFUND_AMOUNT', NULL FROM settled WHERE blind_payout
)
