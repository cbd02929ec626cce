WITH RECURSIVE fired AS (
    SELECT order_id, reason_code FROM signal_contributions
    WHERE signal_value = 1 OR reason_code NOT IN ('PINCODE_REUSE', 'DEVICE_REUSE')
),
subsets AS (
    SELECT order_id, reason_code AS signals, reason_code AS last_code, 1 AS signal_count FROM fired
    UNION ALL
    SELECT order_id, signals || '+' || reason_code, reason_code, signal_count + 1
    FROM subsets JOIN fired USING (order_id) WHERE reason_code > last_code
)
SELECT signals, signal_count, count(*) AS orders, count(*) / (SELECT count(*) FROM clean_orders) AS support,
    avg(bad_outcome_flag) AS bad_rate, sum(loss_amount)::DECIMAL(28, 2) AS loss_amount
FROM subsets JOIN order_outcomes USING (order_id)
WHERE signal_count >= 2
GROUP BY signals, signal_count
HAVING 100 * count(*) >= (SELECT count(*) FROM clean_orders)
