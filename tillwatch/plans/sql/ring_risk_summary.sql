SELECT row_number() OVER (ORDER BY high_orders DESC, loss_amount DESC, ring_id) AS rank, *
FROM (
    SELECT ring_id, ring_users, count(order_id) AS orders, count(*) FILTER (coupon_used_flag = 1) AS coupon_orders,
        count(*) FILTER (risk_band = 'High') AS high_orders,
        coalesce(sum(discount_amount), 0)::DECIMAL(28, 2) AS discount_amount,
        coalesce(sum(loss_amount), 0)::DECIMAL(28, 2) AS loss_amount,
        count(DISTINCT shipping_pincode) FILTER (shipping_pincode NOT IN ('unknown', '')) AS pincodes,
        avg(risk_score) AS avg_risk
    FROM account_rings LEFT JOIN scored_orders USING (user_id)
    GROUP BY ring_id, ring_users
)
