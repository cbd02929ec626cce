WITH RECURSIVE attempts AS (
    SELECT order_id, status, row_number() OVER (PARTITION BY order_id ORDER BY payment_ts, payment_id) AS place
    FROM (SELECT DISTINCT payment_id, order_id, payment_ts, lower(strip(payment_status)) AS status FROM payments)
    JOIN clean_orders USING (order_id)
    WHERE status != '' AND payment_ts IS NOT NULL
),
paying AS (SELECT count(DISTINCT order_id) FROM attempts),
matches(statuses, order_id, place) AS (
    SELECT DISTINCT []::VARCHAR[], order_id, 0::BIGINT FROM attempts
    UNION ALL
    SELECT statuses || [status], order_id, min(attempts.place)
    FROM matches JOIN attempts USING (order_id)
    WHERE attempts.place > matches.place
    GROUP BY statuses, status, order_id
    QUALIFY count(*) OVER (PARTITION BY statuses, status) >= greatest(10, (FROM paying) * 0.002)
)
SELECT array_to_string(statuses, '>') AS pattern, len(statuses)::INT AS pattern_length, count(*) AS orders,
    orders / (FROM paying) AS support, avg(bad_outcome_flag) AS bad_rate,
    sum(loss_amount)::DECIMAL(28, 2) AS loss_amount
FROM matches JOIN order_outcomes USING (order_id)
WHERE len(statuses) > 1
GROUP BY statuses
