-- Each order with its measures, score, reasons and action.
SELECT * FROM order_measures JOIN order_risk_scores USING (order_id) JOIN order_actions USING (order_id, risk_band)
