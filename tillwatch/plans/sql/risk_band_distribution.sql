SELECT position, risk_band, count(order_id) AS orders
FROM (VALUES (1, 'Low'), (2, 'Medium'), (3, 'High')) bands(position, risk_band)
LEFT JOIN order_risk_scores USING (risk_band)
GROUP BY ALL
