-- The pairs of users that share a device, in both directions.
SELECT DISTINCT a.user_id, b.user_id AS neighbour
FROM device_links a JOIN device_links b ON a.device_id = b.device_id AND a.user_id <> b.user_id
