WITH weeks AS (
    SELECT entity_type, entity, week_start, count(*) AS orders, count(DISTINCT user_id) AS users
    FROM (
        SELECT week_start, o.user_id, unnest(['coupon', 'pincode', 'device']) AS entity_type,
            unnest([nullif(coupon_id, 'none'), nullif(shipping_pincode, 'unknown'), nullif(device_id, 'unknown')])
                AS entity
        FROM clean_orders o JOIN order_accounts USING (order_id)
    )
    WHERE entity <> '' AND week_start IS NOT NULL
    GROUP BY ALL
)
SELECT w.*, coalesce(sum(p.orders), 0) / 4 AS baseline
FROM weeks w
LEFT JOIN weeks p ON p.entity_type = w.entity_type AND p.entity = w.entity
    AND p.week_start BETWEEN w.week_start - 28 AND w.week_start - 7
WHERE w.week_start >= (SELECT min(week_start) + 28 FROM clean_orders)
GROUP BY ALL
HAVING w.orders >= 5 AND w.orders >= 3 * baseline
