WITH uses AS (
    SELECT o.*, loss_amount, unnest(['device', 'pincode']) AS scope, unnest([device_id, shipping_pincode]) AS entity
    FROM clean_orders o JOIN order_accounts USING (order_id) JOIN order_outcomes USING (order_id)
    WHERE coupon_used_flag = 1
),
judged AS (
    SELECT *, row_number() OVER (PARTITION BY scope, coupon_id, entity ORDER BY order_ts NULLS LAST, order_id) > 2
        AND entity NOT IN ('unknown', '') AS blocked
    FROM uses
)
SELECT scope, coupon_id, count(*) AS coupon_orders, count(*) FILTER (blocked) AS blocked_orders,
    count(DISTINCT user_id) FILTER (blocked) AS blocked_users,
    sum(if(blocked, discount_amount, 0))::DECIMAL(28, 2) AS discount_saved,
    sum(if(blocked, net_amount, 0))::DECIMAL(28, 2) AS revenue_at_risk,
    sum(if(blocked, loss_amount, 0))::DECIMAL(28, 2) AS loss_avoided
FROM judged
GROUP BY scope, coupon_id
