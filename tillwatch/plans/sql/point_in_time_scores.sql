WITH own AS (
    SELECT *,
        CASE WHEN count(*) OVER past < 5 OR min(net_amount) OVER past = max(net_amount) OVER past THEN 0
             ELSE (net_amount - avg(net_amount) OVER past) / stddev_pop(net_amount) OVER past END AS z
    FROM scored_orders WHERE order_ts IS NOT NULL
    WINDOW past AS (PARTITION BY top_category ORDER BY order_ts)
),
strengths AS (
    SELECT order_id, risk_score AS hindsight_score, unnest(range(1, 14)) AS signal_no,
        unnest([high_discount_flag, 0, (p.coupon_orders_user >= 3)::INT, (p.coupon_users_per_device >= 3)::INT,
                payment_failed_attempts_score, new_user_flag, new_user_plus_coupon, cod_flag,
                (p.pincode_rto_rate >= 0.25)::INT, least(p.pincode_orders_count, 20) / 20,
                least(p.device_orders_count, 20) / 20, (round(abs(z), 11) >= 2.5)::INT,
                (p.prior_refunds_count >= 2)::INT]) AS strength
    FROM own JOIN point_in_time_signals p USING (order_id)
)
SELECT order_id, least(round_even(sum(points)::DOUBLE, 0), 100)::INT AS risk_score,
    CASE WHEN risk_score < 30 THEN 'Low' WHEN risk_score < 50 THEN 'Medium' ELSE 'High' END AS risk_band,
    first(reason_code ORDER BY points DESC, signal_no) AS reason_1, hindsight_score
FROM (SELECT *, (weight * strength)::DECIMAL(4, 1) AS points FROM strengths JOIN signal_list USING (signal_no))
GROUP BY order_id, hindsight_score
