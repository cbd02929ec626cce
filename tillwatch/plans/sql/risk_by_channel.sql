SELECT row_number() OVER (ORDER BY sum(risk_score) / count(*) DESC, count(*) DESC, channel) AS rank,
    channel, count(*) AS orders, avg(risk_score) AS avg_risk, sum(refund_amount)::DECIMAL(28, 2) AS refund_amount
FROM scored_orders JOIN order_sessions USING (order_id)
WHERE channel IS NOT NULL
GROUP BY channel
