WITH marked AS (
    SELECT *, coalesce(signup_ts > lag(signup_ts) OVER in_time + INTERVAL 3 DAY, true)::INT AS opens
    FROM current_users
    WHERE device_id <> '' AND signup_ts IS NOT NULL
    WINDOW in_time AS (PARTITION BY device_id ORDER BY signup_ts)
)
SELECT device_id, min(signup_ts) AS burst_start, max(signup_ts) AS burst_end, count(DISTINCT user_id) AS accounts,
    count(DISTINCT nullif(home_pincode, '')) AS home_pincodes, count(order_id) AS coupon_orders,
    coalesce(sum(discount_amount), 0)::DECIMAL(28, 2) AS discount_amount
FROM (SELECT *, sum(opens) OVER (PARTITION BY device_id ORDER BY signup_ts) AS burst FROM marked)
LEFT JOIN (SELECT * FROM clean_orders WHERE coupon_used_flag = 1) USING (user_id)
GROUP BY device_id, burst
HAVING accounts >= 3
