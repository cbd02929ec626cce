WITH marked AS (
    SELECT *, coalesce(session_ts > lag(session_ts) OVER in_time + INTERVAL 30 MINUTE, true)::INT AS opens
    FROM (SELECT strip(device_id) AS device_id, session_ts, session_id, user_id FROM shop_sessions)
    WHERE device_id <> '' AND session_ts IS NOT NULL
    WINDOW in_time AS (PARTITION BY device_id ORDER BY session_ts)
)
SELECT device_id, min(session_ts) AS burst_start, max(session_ts) AS burst_end,
    count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users
FROM (SELECT *, sum(opens) OVER (PARTITION BY device_id ORDER BY session_ts) AS burst FROM marked)
GROUP BY device_id, burst
HAVING sessions >= 5
