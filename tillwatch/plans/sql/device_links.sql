-- The pairs of user and device, without public devices.
SELECT *
FROM (SELECT user_id, device_id FROM current_users UNION SELECT user_id, device_id FROM current_sessions)
WHERE user_id IS NOT NULL AND device_id <> ''
QUALIFY count(*) OVER (PARTITION BY device_id) <= 50
