SELECT user_id, week_start, count(*) AS orders_count, sum(net_amount)::DECIMAL(28, 2) AS net_revenue,
    sum(refund_flag)::BIGINT AS refunds_count, sum(refund_amount)::DECIMAL(28, 2) AS refund_amount,
    sum(coupon_used_flag)::BIGINT AS coupon_orders_count,
    round_even(round(100 * avg(discount_pct), 8), 0) / 100 AS avg_discount_pct,
    sum(cod_flag)::BIGINT AS cod_orders_count, sum(rto_flag)::BIGINT AS rto_count,
    sum(failed_attempts)::BIGINT AS payment_failures_count,
    round_even(10 * sum(risk_score) / count(*), 0) / 10 AS risk_score_avg
FROM scored_orders
WHERE user_id IS NOT NULL AND order_ts IS NOT NULL
GROUP BY user_id, week_start
