SELECT week_start, sum(orders_count)::BIGINT AS orders, sum(net_revenue)::DECIMAL(28, 2) AS net_revenue,
    sum(refunds_count)::BIGINT AS refunds, sum(refund_amount)::DECIMAL(28, 2) AS refund_amount,
    sum(rto_count)::BIGINT AS rto, sum(coupon_orders_count)::BIGINT AS coupon_orders,
    sum(payment_failures_count)::BIGINT AS payment_failures, avg(risk_score_avg) AS avg_risk,
    round_even(10000 * sum(refunds_count) / sum(orders_count), 0) / 10000 AS refund_rate,
    round_even(10000 * sum(rto_count) / sum(orders_count), 0) / 10000 AS rto_rate
FROM fact_user_risk_weekly
GROUP BY week_start
