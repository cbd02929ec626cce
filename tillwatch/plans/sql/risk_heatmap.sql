SELECT isodow(order_ts)::INT AS "weekday", hour(order_ts)::INT AS "hour", count(*) AS orders,
    avg(risk_score) AS avg_risk, count(*) FILTER (risk_band = 'High') AS high_orders,
    sum(loss_amount)::DECIMAL(28, 2) AS loss_amount
FROM scored_orders
WHERE order_ts IS NOT NULL
GROUP BY ALL
