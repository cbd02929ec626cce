WITH candidates AS (
    SELECT 'curated' AS candidate, order_id, risk_score FROM scored_orders LEFT JOIN coupon_dimension USING (coupon_id)
    UNION ALL
    SELECT 'raw_join', order_id, 0
    FROM shop_orders o
    LEFT JOIN shop_users u ON u.user_id = o.user_id
    LEFT JOIN shop_sessions s ON s.session_id = o.session_id
    LEFT JOIN coupons c ON lower(strip(c.coupon_id)) = lower(strip(o.coupon_id))
)
SELECT candidate, count(risk_score) AS row_count, count(risk_score) - count(order_id) AS missing_order_ids,
    count(order_id) - count(DISTINCT order_id) AS surplus_rows,
    count(*) FILTER (risk_score NOT BETWEEN 0 AND 100) AS scores_out_of_range,
    missing_order_ids + surplus_rows + scores_out_of_range = 0 AS passed
FROM unnest(['curated', 'raw_join']) names(candidate) LEFT JOIN candidates USING (candidate)
GROUP BY candidate
