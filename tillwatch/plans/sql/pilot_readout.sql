WITH per_user AS (
    SELECT pilot, m.user_id, treated, count(o.order_id) AS placed, coalesce(sum(loss_amount), 0)::DOUBLE AS loss
    FROM pilot_members m
    LEFT JOIN clean_orders o
        ON o.user_id = m.user_id AND order_ts >= joined_ts AND order_ts < joined_ts + INTERVAL 28 DAY
    LEFT JOIN order_outcomes USING (order_id)
    GROUP BY ALL
)
SELECT pilot, count(*) FILTER (NOT treated) AS control_users, count(*) FILTER (treated) AS treatment_users,
    avg(loss) FILTER (NOT treated) AS control_loss, avg(loss) FILTER (treated) AS treatment_loss,
    avg(placed) FILTER (NOT treated) AS control_orders, avg(placed) FILTER (treated) AS treatment_orders,
    control_loss - treatment_loss AS loss_prevented,
    sqrt(var_samp(loss) FILTER (NOT treated) / control_users + var_samp(loss) FILTER (treated) / treatment_users)
        AS std_error
FROM per_user
GROUP BY pilot
