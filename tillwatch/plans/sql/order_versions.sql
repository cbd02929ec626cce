-- Every distinct raw order row, normalised. recency is 1 for the version that counts.
SELECT *,
    CASE WHEN gross_amount = 0 THEN 0
         ELSE greatest((discount_amount::DECIMAL(38, 2) * 10000)::HUGEINT
                       / (gross_amount::DECIMAL(38, 2) * 100)::HUGEINT, 0)
    END::DOUBLE AS discount_pct,
    (gross_amount <> 0 AND 2 * discount_amount::DECIMAL(38, 2) * sign(gross_amount) >= abs(gross_amount))::INT
        AS high_discount_flag,
    (coupon_id <> 'none')::INT AS coupon_used_flag,
    (payment_method LIKE '%cod%')::INT AS cod_flag,
    row_number() OVER (PARTITION BY order_id ORDER BY order_ts DESC NULLS FIRST, ingested_at DESC) AS recency
FROM (
    SELECT DISTINCT order_id, user_id, session_id, order_ts,
        date_trunc('week', order_ts)::DATE AS week_start,
        coalesce(gross_amount, 0) AS gross_amount,
        coalesce(discount_amount, 0) AS discount_amount,
        coalesce(net_amount, 0) AS net_amount,
        coalesce(lower(strip(payment_method)), 'unknown') AS payment_method,
        coalesce(lower(strip(coupon_id)), 'none') AS coupon_id,
        coalesce(lower(strip(shipping_city)), 'unknown') AS shipping_city,
        coalesce(strip(shipping_pincode), 'unknown') AS shipping_pincode,
        strip(order_status) AS order_status,
        strip(delivery_note) AS delivery_note,
        ingested_at
    FROM shop_orders
)
