WITH pincodes AS (
    SELECT shipping_pincode, count(*) AS cod_orders, count(*) FILTER (returned) AS rto_orders,
        avg(returned::INT) AS cod_rto_rate, count(DISTINCT user_id) FILTER (returned) AS rto_users,
        sum(if(returned, net_amount, 0))::DECIMAL(28, 2) AS rto_value
    FROM returned_orders WHERE cod_flag = 1 GROUP BY ALL
)
SELECT row_number() OVER worst_first AS rank, *,
    sum(rto_orders) OVER worst_first / (SELECT sum(rto_orders) FROM pincodes) AS cumulative_share
FROM pincodes
WHERE shipping_pincode NOT IN ('unknown', '') AND cod_orders >= 3 AND 5 * rto_orders >= cod_orders
WINDOW worst_first AS (ORDER BY rto_orders DESC, rto_value DESC, shipping_pincode)
