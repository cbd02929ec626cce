WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY order_ts NULLS LAST, order_id)
        - row_number() OVER (PARTITION BY user_id, refund_flag ORDER BY order_ts NULLS LAST, order_id) AS island
    FROM clean_orders JOIN order_outcomes USING (order_id)
    WHERE user_id IS NOT NULL
),
streaks AS (SELECT *, sum(refund_flag) OVER (PARTITION BY user_id, island) AS streak FROM numbered),
reasons AS (
    SELECT user_id, lower(strip(refund_reason)) AS top_reason
    FROM refunds JOIN clean_orders USING (order_id)
    WHERE top_reason <> ''
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(DISTINCT refund_id) DESC, top_reason) = 1
)
SELECT user_id, count(*) AS orders, sum(refund_flag)::BIGINT AS refunded_orders, avg(refund_flag) AS refund_rate,
    sum(net_amount)::DECIMAL(28, 2) AS net_revenue, sum(refund_amount)::DECIMAL(28, 2) AS refund_amount,
    max(streak)::BIGINT AS longest_streak, top_reason
FROM streaks LEFT JOIN reasons USING (user_id)
GROUP BY user_id, top_reason
HAVING refunded_orders >= 2
