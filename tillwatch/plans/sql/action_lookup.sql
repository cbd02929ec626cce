-- The action for every band and triple of reasons.
WITH slots AS (SELECT reason_code AS code FROM signal_list UNION ALL SELECT '')
SELECT risk_band, a.code AS reason_1, b.code AS reason_2, c.code AS reason_3,
    CASE WHEN risk_band = 'Low' THEN 'ALLOW'
         WHEN risk_band = 'Medium' AND codes && ['HIGH_DISCOUNT', 'NEW_USER_COUPON'] THEN 'SOFT_FRICTION_OTP'
         WHEN risk_band = 'Medium' THEN 'MONITOR'
         WHEN codes && ['DEVICE_REUSE', 'PINCODE_REUSE'] AND codes && ['NEW_USER_COUPON', 'NEW_USER']
             THEN 'HOLD_FOR_MANUAL_REVIEW'
         WHEN codes @> ['PAYMENT_FAIL_SPIKE'] THEN 'CALL_VERIFICATION'
         WHEN codes @> ['HIGH_RTO_PINCODE', 'COD_ORDER'] THEN 'OTP_ADDRESS_CONFIRMATION'
         ELSE 'MANUAL_REVIEW' END AS recommended_action
FROM (VALUES ('Low'), ('Medium'), ('High')) bands(risk_band), slots a, slots b, slots c,
    LATERAL (SELECT [a.code, b.code, c.code] AS codes)
