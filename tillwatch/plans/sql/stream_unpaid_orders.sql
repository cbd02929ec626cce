SELECT o.order_id, order_ts, count(payment_id) AS attempts,
    count(*) FILTER (lower(payment_status) LIKE '%fail%') AS failed_attempts, max(payment_ts) AS last_attempt_ts
FROM (
    SELECT DISTINCT order_id, order_ts FROM shop_orders
    WHERE order_ts IS NOT NULL AND coalesce(lower(payment_method), '') NOT LIKE '%cod%'
) o
LEFT JOIN (SELECT DISTINCT * FROM payments) p
    ON p.order_id = o.order_id AND payment_ts BETWEEN order_ts - INTERVAL 5 MINUTE AND order_ts + INTERVAL 30 MINUTE
GROUP BY o.order_id, order_ts
HAVING count(*) FILTER (lower(payment_status) LIKE '%success%') = 0
