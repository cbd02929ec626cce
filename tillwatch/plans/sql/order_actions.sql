SELECT order_id, risk_band, recommended_action FROM order_risk_scores NATURAL JOIN action_lookup
