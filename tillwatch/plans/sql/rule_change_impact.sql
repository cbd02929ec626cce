SELECT s.recommended_action AS current_action, m.recommended_action AS proposed_action, count(*) AS orders,
    sum(net_amount)::DECIMAL(28, 2) AS net_amount, sum(loss_amount)::DECIMAL(28, 2) AS loss_amount,
    sum(bad_outcome_flag)::BIGINT AS bad_orders, avg(m.risk_score - s.risk_score) AS avg_score_change
FROM scored_orders s JOIN memo_profile_scores m USING (order_id)
GROUP BY ALL
