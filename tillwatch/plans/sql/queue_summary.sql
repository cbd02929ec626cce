SELECT row_number() OVER (ORDER BY risk_band, count(*) DESC, recommended_action)::INT AS position,
    risk_band, recommended_action, count(*) AS orders, sum(net_amount)::DECIMAL(28, 2) AS total_value
FROM scored_orders
GROUP BY risk_band, recommended_action
