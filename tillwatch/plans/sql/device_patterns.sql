SELECT row_number() OVER (ORDER BY count(DISTINCT user_id) DESC, sum(risk_score) / count(*) DESC, device_id) AS rank,
    device_id, count(*) AS orders, count(DISTINCT user_id) AS users,
    sum(refund_amount)::DECIMAL(28, 2) AS refund_amount, sum(risk_score) / count(*) AS avg_risk
FROM scored_orders
GROUP BY device_id
