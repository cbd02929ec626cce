WITH labelled AS (
    SELECT *, coalesce(city_tier::VARCHAR, 'unknown') AS tier,
        CASE WHEN user_id IS NULL THEN 'guest' WHEN new_user_flag = 1 THEN 'new' ELSE 'returning' END AS user_type
    FROM scored_orders JOIN order_sessions USING (order_id)
),
grouped AS (
    SELECT *, unnest([
        ['channel_device', coalesce(lower(channel), 'unknown'), coalesce(lower(device), 'unknown')],
        ['city_tier', tier, 'all'], ['tier_pincode', tier, shipping_pincode], ['user_type', user_type, 'all'],
        ['payment_method', payment_method, 'all'], ['category', top_category, 'all'], ['total', 'all', 'all']]) AS part
    FROM labelled
)
SELECT part[1] AS segment, part[2] AS value_1, part[3] AS value_2, count(*) AS orders,
    sum(net_amount)::DECIMAL(28, 2) AS net_revenue, sum(loss_amount)::DECIMAL(28, 2) AS loss_amount,
    avg(risk_score) AS avg_risk, avg(refund_flag) AS refund_rate, avg(rto_flag) AS rto_rate,
    count(*) FILTER (risk_band = 'High') AS high_orders
FROM grouped
GROUP BY ALL
