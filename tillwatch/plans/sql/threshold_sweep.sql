SELECT threshold::INT AS threshold, count(order_id) AS flagged_orders,
    count(*) FILTER (bad_outcome_flag = 1) AS true_positives,
    count(*) FILTER (bad_outcome_flag = 0) AS false_positives,
    true_positives / nullif(flagged_orders, 0) AS "precision",
    true_positives / (SELECT nullif(count(*), 0) FROM scored_orders WHERE bad_outcome_flag = 1) AS recall,
    false_positives / (SELECT nullif(count(*), 0) FROM scored_orders WHERE bad_outcome_flag = 0) AS false_positive_rate,
    coalesce(sum(loss_amount), 0)::DECIMAL(28, 2) AS loss_caught,
    coalesce(sum(net_amount) FILTER (bad_outcome_flag = 0), 0)::DECIMAL(28, 2) AS good_revenue_flagged
FROM range(101) cuts(threshold) LEFT JOIN scored_orders ON risk_score >= threshold
GROUP BY threshold
