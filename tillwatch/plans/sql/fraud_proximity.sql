WITH RECURSIVE reached(user_id, hops, nearest_fraud_user) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0, user_id
    FROM clean_orders JOIN order_labels USING (order_id)
    WHERE label = 1 AND user_id IS NOT NULL
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(nearest_fraud_user)
    FROM reached JOIN device_neighbours USING (user_id)
    WHERE neighbour NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY neighbour
)
SELECT * FROM reached
