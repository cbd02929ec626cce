SELECT device_id, count(*) AS session_rows, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT strip(device_id) AS device_id FROM shop_sessions)
WHERE device_id <> ''
GROUP BY device_id
QUALIFY 500 * count(*) >= sum(count(*)) OVER ()
