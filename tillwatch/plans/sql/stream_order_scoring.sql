WITH past AS (SELECT * FROM order_measures WHERE order_ts < '2025-02-01'),
by_user AS (SELECT user_id, sum(coupon_used_flag) AS redeemed, sum(refund_flag) AS refunded FROM past GROUP BY ALL),
by_device AS (
    SELECT device_id, count(*) AS on_device, count(DISTINCT user_id) FILTER (coupon_used_flag = 1) AS redeemers
    FROM past GROUP BY ALL
),
by_pincode AS (SELECT shipping_pincode, count(*) AS at_pincode, sum(rto_flag) AS returned FROM past GROUP BY ALL),
by_category AS (
    SELECT top_category, avg(net_amount) AS mean, stddev_pop(net_amount) AS deviation
    FROM past GROUP BY ALL HAVING count(*) >= 5 AND min(net_amount) < max(net_amount)
),
strengths AS (
    SELECT order_id, unnest(range(1, 14)) AS signal_no,
        unnest([high_discount_flag, 0, (redeemed >= 3)::INT, (redeemers >= 3)::INT, payment_failed_attempts_score,
                new_user_flag, new_user_plus_coupon, cod_flag, (4 * returned >= at_pincode)::INT, at_pincode / 20,
                on_device / 20, (round(abs(net_amount - mean) / deviation, 11) >= 2.5)::INT, (refunded >= 2)::INT])
            AS strength
    FROM order_measures
    LEFT JOIN by_user USING (user_id)
    LEFT JOIN by_device USING (device_id)
    LEFT JOIN by_pincode USING (shipping_pincode)
    LEFT JOIN by_category USING (top_category)
),
summed AS (
    SELECT order_id, sum(points) AS total,
        list(reason_code ORDER BY points DESC, signal_no) FILTER (points > 0) AS codes
    FROM (SELECT *, (weight * least(coalesce(strength, 0), 1))::DECIMAL(4, 1) AS points
          FROM strengths JOIN signal_list USING (signal_no))
    GROUP BY order_id
)
SELECT *
FROM (
    SELECT order_id, least(round_even(total::DOUBLE, 0), 100)::INT AS risk_score,
        CASE WHEN risk_score < 30 THEN 'Low' WHEN risk_score < 50 THEN 'Medium' ELSE 'High' END AS risk_band,
        coalesce(codes[1], '') AS reason_1, coalesce(codes[2], '') AS reason_2, coalesce(codes[3], '') AS reason_3
    FROM summed
) NATURAL JOIN action_lookup
