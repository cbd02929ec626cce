SELECT week_start, count(*) AS orders, sum(net_amount)::DECIMAL(28, 2) AS net_revenue,
    sum(discount_amount)::DECIMAL(28, 2) AS discount_amount, sum(coupon_used_flag)::BIGINT AS coupon_orders,
    sum(cod_flag)::BIGINT AS cod_orders, sum(high_discount_flag)::BIGINT AS high_discount_orders
FROM clean_orders
WHERE week_start IS NOT NULL
GROUP BY week_start
