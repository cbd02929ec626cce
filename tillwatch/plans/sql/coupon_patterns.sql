SELECT row_number() OVER (ORDER BY sum(risk_score) / count(*) DESC, count(*) DESC, coupon_id) AS rank,
    coupon_id, count(*) AS orders, sum(refund_amount)::DECIMAL(28, 2) AS refund_amount, sum(rto_flag)::BIGINT AS rto,
    sum(risk_score) / count(*) AS avg_risk, avg(discount_pct) AS avg_discount
FROM scored_orders
GROUP BY coupon_id
