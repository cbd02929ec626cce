SELECT row_number() OVER (ORDER BY sum(risk_score) / count(*) DESC, count(*) DESC, payment_method) AS rank,
    payment_method, count(*) AS orders, avg(risk_score) AS avg_risk,
    sum(refund_amount)::DECIMAL(28, 2) AS refund_amount, sum(rto_flag)::BIGINT AS rto
FROM scored_orders
GROUP BY payment_method
