-- How far each pilot's treated arm stays within each guardrail's limit, with the textbook standard error of that.
SELECT pilot, metric, c.value * (1 + change) AS limit_value,
    sign(change) * (c.value * (1 + change) - t.value) AS headroom,
    sqrt((c.std_error * (1 + change)) ** 2 + t.std_error ** 2) AS std_error,
    least(c.users_with_events, t.users_with_events) AS users_with_events
FROM (FROM pilot_guardrail_errors WHERE arm = 'control') c
JOIN (FROM pilot_guardrail_errors WHERE arm = 'treatment') t USING (pilot, metric)
JOIN (
    VALUES ('conversion_rate', -0.05), ('cancellation_rate', 0.10), ('payment_success_rate', -0.02),
        ('avg_order_value', -0.05), ('repeat_refund_user_rate', 0.25), ('dispute_rate', 0.25)
) tolerated(metric, change) USING (metric)
