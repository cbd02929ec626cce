WITH calendar AS (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM clean_orders
),
weeks AS (
    SELECT week_start, count(order_id) AS orders, coalesce(sum(refund_amount), 0)::DECIMAL(28, 2) AS refund_amount,
        avg(refund_flag) AS refund_rate, avg(rto_flag) FILTER (cod_flag = 1) AS cod_rto_rate,
        avg(coupon_used_flag) AS coupon_rate, avg(discount_pct) AS avg_discount_pct,
        sum(failed_attempts) / nullif(sum(payment_attempts), 0) AS payment_failure_rate,
        count(*) FILTER (risk_score >= 35) AS suspicious_orders, count(*) FILTER (risk_band = 'Low') AS low_orders,
        count(*) FILTER (risk_band = 'Medium') AS medium_orders, count(*) FILTER (risk_band = 'High') AS high_orders
    FROM calendar LEFT JOIN scored_orders USING (week_start)
    GROUP BY week_start
)
SELECT w.*, (w.refund_amount - p.refund_amount)::DECIMAL(28, 2) AS refund_amount_change,
    w.refund_rate - p.refund_rate AS refund_rate_change, w.cod_rto_rate - p.cod_rto_rate AS cod_rto_rate_change,
    w.coupon_rate - p.coupon_rate AS coupon_rate_change,
    w.avg_discount_pct - p.avg_discount_pct AS avg_discount_pct_change,
    w.payment_failure_rate - p.payment_failure_rate AS payment_failure_rate_change,
    w.suspicious_orders - p.suspicious_orders AS suspicious_orders_change
FROM weeks w LEFT JOIN weeks p ON p.week_start = w.week_start - 7
