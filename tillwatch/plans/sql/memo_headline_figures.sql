SELECT count(*) AS total_orders, coalesce(sum(refund_amount), 0)::DECIMAL(28, 2) AS refund_amount,
    count(*) FILTER (refund_flag = 1) AS refunded_orders, count(*) FILTER (rto_flag = 1) AS rto_orders,
    count(*) FILTER (risk_band = 'Low') AS low_orders, count(*) FILTER (risk_band = 'Medium') AS medium_orders,
    count(*) FILTER (risk_band = 'High') AS high_orders,
    coalesce(avg(refund_flag), 0) AS refund_rate, coalesce(avg(rto_flag), 0) AS rto_rate,
    coalesce(avg((risk_band = 'High')::INT), 0) AS high_risk_rate, coalesce(avg(risk_score), 0) AS avg_risk,
    coalesce(sum(refund_amount), 0)::DOUBLE * 0.20 * 0.50 AS estimated_savings
FROM scored_orders
