SELECT order_id, count(is_fail) AS payment_attempts,
    count(*) FILTER (is_fail = 1) AS failed_attempts,
    count(*) FILTER (is_success = 1) AS success_attempts,
    CASE failed_attempts WHEN 0 THEN 0 WHEN 1 THEN 0.35 WHEN 2 THEN 0.65 ELSE 1 END::DOUBLE
        AS payment_failed_attempts_score
FROM (SELECT DISTINCT order_id FROM shop_orders) LEFT JOIN payment_status_flags USING (order_id)
GROUP BY order_id
