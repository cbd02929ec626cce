SELECT unnest(range(1, 5))::INT AS position,
    unnest(['Projected Prevented Loss', 'Expected Manual Review Volume', 'Expected OTP Volume',
            'Expected Call Verification Volume']) AS metric,
    unnest(figures) AS value, NULL::VARCHAR AS note
FROM (
    SELECT [round_even((coalesce(sum(refund_amount), 0) * 10)::DOUBLE, 0) / 100,
            count(*) FILTER (recommended_action IN ('MANUAL_REVIEW', 'HOLD_FOR_MANUAL_REVIEW')),
            count(*) FILTER (recommended_action IN ('SOFT_FRICTION_OTP', 'OTP_ADDRESS_CONFIRMATION')),
            count(*) FILTER (recommended_action = 'CALL_VERIFICATION')] AS figures
    FROM scored_orders
)
UNION ALL VALUES
    (5, 'Experiment Window (weeks)', NULL, '2-4'),
    (6, 'Primary KPI 1', NULL, 'Refund Rate'),
    (7, 'Primary KPI 2', NULL, 'RTO Rate'),
    (8, 'Primary KPI 3', NULL, 'Flagged Order Share'),
    (9, 'Guardrail 1', NULL, 'Conversion Rate'),
    (10, 'Guardrail 2', NULL, 'Payment Success Rate')
