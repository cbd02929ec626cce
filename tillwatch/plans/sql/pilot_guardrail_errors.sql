-- The pilots' guardrails with the textbook standard error of a ratio, which resampled intervals must agree with.
WITH placed AS (
    SELECT pilot, m.user_id, count(*) AS orders, count(*) FILTER (order_status ILIKE '%cancel%') AS cancelled,
        sum(success_attempts) AS succeeded, sum(payment_attempts) AS attempts, sum(net_amount) AS spent,
        (sum(refund_flag) >= 2)::INT AS repeats, 1 AS buyer,
        count(*) FILTER (order_id IN (SELECT order_id FROM refunds WHERE refund_status ILIKE '%disput%')) AS disputed
    FROM pilot_members m
    JOIN clean_orders o ON o.user_id = m.user_id AND order_ts >= joined_ts AND order_ts < joined_ts + INTERVAL 28 DAY
    JOIN order_payments USING (order_id) JOIN order_outcomes USING (order_id)
    GROUP BY pilot, m.user_id
),
visited AS (
    SELECT pilot, user_id, count(*) AS visits FROM pilot_members JOIN current_sessions USING (user_id)
    WHERE session_ts >= joined_ts AND session_ts < joined_ts + INTERVAL 28 DAY GROUP BY ALL
),
terms AS (
    SELECT pilot, treated,
        unnest(['conversion_rate', 'cancellation_rate', 'payment_success_rate', 'avg_order_value',
                'repeat_refund_user_rate', 'dispute_rate']) AS metric,
        coalesce(unnest([orders, cancelled, succeeded, spent::DOUBLE, repeats, disputed]), 0) AS y,
        coalesce(unnest([visits, orders, attempts, orders, buyer, orders]), 0) AS x
    FROM pilot_members LEFT JOIN placed USING (pilot, user_id) LEFT JOIN visited USING (pilot, user_id)
),
arms AS (
    SELECT pilot, metric, treated, max(value) AS value, sum((y - value * x) ** 2) / sum(x) ** 2 AS variance,
        count(*) FILTER (y != 0) AS users
    FROM (
        SELECT *, sum(y) OVER arm / nullif(sum(x) OVER arm, 0) AS value FROM terms
        WINDOW arm AS (PARTITION BY pilot, metric, treated)
    )
    GROUP BY ALL
)
SELECT pilot, metric, unnest(['control', 'treatment', 'difference']) AS arm,
    unnest([c.value, t.value, t.value - c.value]) AS value,
    sqrt(unnest([c.variance, t.variance, t.variance + c.variance])) AS std_error,
    unnest([c.users, t.users, least(t.users, c.users)]) AS users_with_events
FROM (FROM arms WHERE NOT treated) c FULL JOIN (FROM arms WHERE treated) t USING (pilot, metric)
