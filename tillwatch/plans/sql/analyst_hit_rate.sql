SELECT recommended_action, count(*) AS orders, count(first_review) AS reviewed_orders, count(label) AS labelled_orders,
    count(*) FILTER (label = 1) AS fraud_orders, avg(label) AS hit_rate,
    coalesce(sum(loss_amount) FILTER (label = 1), 0)::DECIMAL(28, 2) AS fraud_loss,
    median((epoch_us(first_review) - epoch_us(order_ts)) / 3600000000) AS median_hours
FROM scored_orders
LEFT JOIN (SELECT order_id, min(reviewed_ts) AS first_review FROM case_reviews GROUP BY ALL) USING (order_id)
LEFT JOIN order_labels USING (order_id)
GROUP BY ALL
