WITH RECURSIVE reached AS (
    SELECT user_id, user_id AS origin FROM device_neighbours GROUP BY user_id HAVING user_id < min(neighbour)
    UNION
    SELECT neighbour, origin FROM reached JOIN device_neighbours USING (user_id) WHERE neighbour > origin
),
members AS (SELECT user_id, min(origin) AS ring_id FROM reached GROUP BY user_id),
sizes AS (
    SELECT ring_id, count(DISTINCT user_id) AS ring_users, count(DISTINCT device_id) AS ring_devices
    FROM members JOIN device_links USING (user_id) GROUP BY ring_id
)
SELECT user_id, ring_id, ring_users, ring_devices FROM members JOIN sizes USING (ring_id)
