SELECT row_number() OVER (ORDER BY sum(risk_score) / count(*) DESC, count(*) DESC, shipping_pincode) AS rank,
    shipping_pincode, count(*) AS orders, sum(refund_amount)::DECIMAL(28, 2) AS refund_amount,
    sum(rto_flag)::BIGINT AS rto, sum(risk_score) / count(*) AS avg_risk, avg(rto_flag) AS rto_rate
FROM scored_orders
GROUP BY shipping_pincode
