SELECT unnest(range(1, 10))::INT AS position,
    unnest(['Total Orders', 'Refund Loss', 'RTO Rate', 'Payment Fail Rate', 'Coupon Abuse Rate', 'Flagged Orders',
            'High Risk Orders', 'Medium Risk Orders', 'Low Risk Orders']) AS metric,
    coalesce(unnest(figures), 0) AS value
FROM (
    SELECT [count(*), sum(refund_amount)::DOUBLE,
            round_even(10000 * sum(rto_flag) / count(*), 0) / 10000,
            round_even(10000 * sum(failed_attempts) / count(*), 0) / 10000,
            round_even(10000 * sum(coupon_used_flag) / count(*), 0) / 10000,
            count(*) FILTER (risk_score >= 35), count(*) FILTER (risk_band = 'High'),
            count(*) FILTER (risk_band = 'Medium'), count(*) FILTER (risk_band = 'Low')] AS figures
    FROM scored_orders
)
