WITH strengths AS (
    SELECT order_id, unnest(range(1, 14)) AS signal_no,
        unnest([(discount_pct >= 40)::INT, least(discount_pct / 80, 1), (coupon_orders_user >= 2)::INT,
                (coupon_users_per_device >= 2)::INT, payment_failed_attempts_score, (days_since_signup <= 14)::INT,
                (days_since_signup <= 14)::INT * coupon_used_flag, cod_flag,
                (pincode_orders_count >= 3 AND pincode_rto_rate >= 0.2)::INT, pincode_reuse_score, device_reuse_score,
                (round(abs(net_amount_z), 11) >= 2)::INT, (prior_refunds_count >= 1)::INT]) AS strength
    FROM order_measures
),
summed AS (
    SELECT order_id, sum(points) AS total,
        list(reason_code ORDER BY points DESC, signal_no) FILTER (points > 0) AS codes
    FROM (SELECT *, (memo_weight * strength)::DECIMAL(18, 11) AS points
          FROM strengths JOIN signal_list USING (signal_no))
    GROUP BY order_id
)
SELECT *
FROM (
    SELECT order_id, least(round_even(total::DOUBLE, 0), 100)::INT AS risk_score,
        CASE WHEN risk_score < 35 THEN 'Low' WHEN risk_score < 60 THEN 'Medium' ELSE 'High' END AS risk_band,
        coalesce(codes[1], '') AS reason_1, coalesce(codes[2], '') AS reason_2, coalesce(codes[3], '') AS reason_3
    FROM summed
) NATURAL JOIN action_lookup
