WITH known AS (
    SELECT edition, week_start, user_id, net_amount,
        (SELECT coalesce(sum(refund_amount), 0) FROM refunds r
         WHERE r.order_id = o.order_id AND r.ingested_at < cut_off) AS refunded,
        EXISTS (SELECT 1 FROM shipments s
                WHERE s.order_id = o.order_id AND s.ingested_at < cut_off AND shipment_status ILIKE '%rto%') AS returned
    FROM order_versions o
    JOIN (VALUES ('old', TIMESTAMP '2025-02-01'), ('new', TIMESTAMP 'infinity')) editions(edition, cut_off)
        ON ingested_at < cut_off
    QUALIFY recency = min(recency) OVER (PARTITION BY edition, order_id)
),
weeks AS (
    SELECT edition, week_start, count(*) AS orders, sum(net_amount)::DECIMAL(28, 2) AS revenue,
        sum(refunded)::DECIMAL(28, 2) AS refunded, count(*) FILTER (returned) AS rto
    FROM known WHERE user_id IS NOT NULL AND week_start IS NOT NULL GROUP BY ALL
)
SELECT week_start,
    CASE WHEN o.orders IS NULL THEN 'added' WHEN n.orders IS NULL THEN 'removed'
         WHEN (o.orders, o.revenue, o.refunded, o.rto) = (n.orders, n.revenue, n.refunded, n.rto) THEN 'unchanged'
         ELSE 'restated' END AS status,
    o.orders AS old_orders, n.orders AS new_orders, o.revenue AS old_net_revenue, n.revenue AS new_net_revenue,
    o.refunded AS old_refund_amount, n.refunded AS new_refund_amount, o.rto AS old_rto, n.rto AS new_rto
FROM (SELECT * FROM weeks WHERE edition = 'old') o
FULL JOIN (SELECT * FROM weeks WHERE edition = 'new') n USING (week_start)
