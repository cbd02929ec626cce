WITH timed AS (
    SELECT order_id, order_ts, user_id, nullif(device_id_session, '') AS device_id
    FROM clean_orders JOIN order_sessions USING (order_id)
    WHERE order_ts IS NOT NULL
),
by_user AS (
    SELECT order_id, count(session_id) AS user_sessions, count(DISTINCT nullif(s.device_id, '')) AS user_devices
    FROM timed o LEFT JOIN current_sessions s
        ON s.user_id = o.user_id AND session_ts BETWEEN order_ts - INTERVAL 24 HOUR AND order_ts
    GROUP BY order_id
),
by_device AS (
    SELECT order_id, count(session_id) AS device_sessions, count(DISTINCT s.user_id) AS device_users
    FROM timed o LEFT JOIN current_sessions s
        ON s.device_id = o.device_id AND session_ts BETWEEN order_ts - INTERVAL 24 HOUR AND order_ts
    GROUP BY order_id
)
SELECT * FROM by_user JOIN by_device USING (order_id)
