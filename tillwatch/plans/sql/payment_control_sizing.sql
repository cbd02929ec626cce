WITH attempts AS (
    SELECT order_id, list(payment_ts ORDER BY payment_ts) FILTER (lower(payment_status) LIKE '%fail%') AS failures,
        min(payment_ts) FILTER (lower(payment_status) LIKE '%success%') AS paid_ts
    FROM (SELECT DISTINCT * FROM payments WHERE payment_ts IS NOT NULL)
    GROUP BY order_id
),
calls AS (
    SELECT *, count(*) OVER (PARTITION BY min_failures, failures[min_failures]::DATE) AS that_day,
        len([moment FOR moment IN failures IF moment > failures[min_failures]]) AS stopped,
        paid_ts IS NOT NULL AND bad_outcome_flag = 0 AS good
    FROM (SELECT *, unnest([2, 3]) AS min_failures FROM attempts)
    JOIN clean_orders USING (order_id) JOIN order_outcomes USING (order_id)
    WHERE order_ts IS NOT NULL AND failures[min_failures] <= coalesce(paid_ts, 'infinity')
),
sized AS (
    SELECT min_failures, count(order_id) AS target_orders, count(DISTINCT user_id) AS target_users,
        coalesce(max(that_day), 0) AS peak_daily_calls, coalesce(sum(stopped), 0)::BIGINT AS failures_stopped,
        count(*) FILTER (good) AS good_orders,
        coalesce(sum(net_amount) FILTER (good), 0)::DECIMAL(28, 2) AS revenue_at_risk,
        coalesce(sum(loss_amount), 0)::DECIMAL(28, 2) AS loss_amount, sum(bad_outcome_flag) AS bad, target_orders AS n
    FROM (VALUES (2), (3)) thresholds(min_failures) LEFT JOIN calls USING (min_failures)
    GROUP BY min_failures
)
SELECT * EXCLUDE (bad, n), bad / n AS baseline_rate,
    ((785 * (100 * bad * (n - bad) + 9 * bad * (10 * n - 9 * bad)) - 1) // nullif(100 * bad * bad, 0) + 1)::BIGINT
        AS orders_per_arm,
    2 * orders_per_arm * (SELECT count(DISTINCT week_start) FROM clean_orders) / n AS weeks_needed
FROM sized
