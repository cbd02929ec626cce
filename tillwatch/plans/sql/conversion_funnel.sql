WITH staged AS (
    SELECT session_id, order_id, coalesce(lower(order_status) NOT LIKE '%cancel%', true) AS is_confirmed,
        is_confirmed AND delivered_flag = 1 AND rto_flag = 0 AS is_delivered,
        is_delivered AND refund_flag = 0 AS is_kept
    FROM clean_orders JOIN order_outcomes USING (order_id)
)
SELECT date_trunc('week', session_ts)::DATE AS week_start, coalesce(lower(channel), 'unknown') AS channel,
    coalesce(lower(device), 'unknown') AS device, count(DISTINCT session_id) AS sessions,
    count(DISTINCT session_id) FILTER (order_id IS NOT NULL) AS ordered,
    count(DISTINCT session_id) FILTER (is_confirmed) AS confirmed,
    count(DISTINCT session_id) FILTER (is_delivered) AS delivered,
    count(DISTINCT session_id) FILTER (is_kept) AS kept,
    ordered / sessions AS conversion_rate
FROM current_sessions LEFT JOIN staged USING (session_id)
WHERE session_ts IS NOT NULL
GROUP BY 1, 2, 3
