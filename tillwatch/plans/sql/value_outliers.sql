SELECT *, (round(abs(net_amount_z), 11) >= 2.5)::INT AS value_outlier_flag
FROM (
    SELECT order_id, top_category, net_amount,
        CASE WHEN count(*) OVER peers < 5 OR min(net_amount) OVER peers = max(net_amount) OVER peers THEN 0
             ELSE (net_amount - avg(net_amount) OVER peers) / stddev_pop(net_amount) OVER peers END AS net_amount_z
    FROM clean_orders JOIN order_baskets USING (order_id)
    WINDOW peers AS (PARTITION BY top_category)
)
