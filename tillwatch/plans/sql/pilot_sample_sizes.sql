WITH targets AS (
    SELECT pilot, count(order_id) AS n, sum(bad_outcome_flag) AS bad, coalesce(sum(loss_amount), 0) AS loss
    FROM (VALUES ('coupon_limit'), ('new_user_otp'), ('cod_confirmation'), ('manual_review')) pilots(pilot)
    LEFT JOIN scored_orders ON order_ts IS NOT NULL AND CASE pilot
        WHEN 'coupon_limit' THEN coupon_used_flag + coupon_device_reuse_flag = 2
        WHEN 'new_user_otp' THEN new_user_plus_coupon = 1
        WHEN 'cod_confirmation' THEN cod_flag + high_rto_pincode_flag = 2
        ELSE risk_band = 'High' END
    GROUP BY pilot
)
SELECT pilot, n AS target_orders, loss::DECIMAL(28, 2) AS loss_amount, bad / n AS baseline_rate,
    -- The sample size formula with both sides multiplied by (10 n)^2, rounded up in whole numbers.
    ((785 * (100 * bad * (n - bad) + 9 * bad * (10 * n - 9 * bad)) - 1) // nullif(100 * bad * bad, 0) + 1)::BIGINT
        AS orders_per_arm,
    2 * orders_per_arm * (SELECT count(DISTINCT week_start) FROM clean_orders) / n AS weeks_needed
FROM targets
