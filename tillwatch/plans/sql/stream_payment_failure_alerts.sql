WITH failed AS (
    SELECT *, count(*) OVER (PARTITION BY order_id ORDER BY payment_ts RANGE INTERVAL 10 MINUTE PRECEDING) AS recent
    FROM (SELECT DISTINCT * FROM payments)
    WHERE order_id IS NOT NULL AND payment_ts IS NOT NULL AND lower(payment_status) LIKE '%fail%'
)
SELECT order_id, min(payment_ts) FILTER (recent >= 3) AS alert_ts, min(payment_ts) AS first_failure_ts,
    count(*) AS failures
FROM failed
GROUP BY order_id
HAVING max(recent) >= 3
