SELECT date_trunc('month', order_ts)::DATE AS month_start, count(*) AS orders,
    sum(net_amount)::DECIMAL(28, 2) AS net_revenue, sum(refund_amount)::DECIMAL(28, 2) AS refund_loss,
    sum(if(cod_flag + rto_flag = 2, net_amount, 0))::DECIMAL(28, 2) AS cod_rto_loss,
    (refund_loss + cod_rto_loss)::DECIMAL(28, 2) AS loss_amount,
    (refund_loss + cod_rto_loss)::DOUBLE / nullif(net_revenue, 0) AS loss_rate,
    (refund_loss + cod_rto_loss)::DOUBLE * 0.20 * 0.50 AS preventable_loss
FROM clean_orders JOIN order_outcomes USING (order_id)
WHERE order_ts IS NOT NULL
GROUP BY month_start
