SELECT device_id, count(*) AS coupon_users, min(first_use) AS first_use_ts, list_sort(list(first_use))[3] AS alert_ts
FROM (
    SELECT device_id, user_id, min(order_ts) AS first_use
    FROM order_versions JOIN current_users USING (user_id)
    WHERE coupon_used_flag = 1 AND order_ts IS NOT NULL AND device_id <> ''
    GROUP BY ALL
)
GROUP BY device_id
HAVING count(*) >= 3
