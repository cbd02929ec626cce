WITH attempts AS (
    SELECT DISTINCT user_id, p.* FROM payments p JOIN clean_orders USING (order_id)
    WHERE user_id IS NOT NULL AND payment_ts IS NOT NULL
),
marked AS (
    SELECT *, coalesce(payment_ts > lag(payment_ts) OVER in_time + INTERVAL 10 MINUTE, true)::INT AS opens
    FROM attempts WHERE lower(payment_status) LIKE '%fail%'
    WINDOW in_time AS (PARTITION BY user_id ORDER BY payment_ts)
),
bursts AS (
    SELECT user_id, min(payment_ts) AS burst_start, max(payment_ts) AS burst_end, count(*) AS failures,
        count(DISTINCT order_id) AS orders, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS attempted_amount
    FROM (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY payment_ts) AS burst FROM marked)
    GROUP BY user_id, burst
)
SELECT *, EXISTS (
    SELECT 1 FROM attempts a
    WHERE a.user_id = b.user_id AND lower(payment_status) LIKE '%success%'
        AND payment_ts BETWEEN burst_start AND burst_end + INTERVAL 10 MINUTE) AS got_through
FROM bursts b
WHERE failures >= 3
