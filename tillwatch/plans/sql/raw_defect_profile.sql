WITH cells AS (
    SELECT 'shop_users' AS table_name, unnest(['home_pincode', 'device_id']) AS column_name,
        unnest([home_pincode, device_id]) AS value FROM shop_users
    UNION ALL SELECT 'shop_sessions', unnest(['channel', 'device']), unnest([channel, device]) FROM shop_sessions
    UNION ALL SELECT 'shop_orders', unnest(['payment_method', 'coupon_id', 'shipping_pincode']),
        unnest([payment_method, coupon_id, shipping_pincode]) FROM shop_orders
    UNION ALL SELECT 'payments', 'payment_status', payment_status FROM payments
    UNION ALL SELECT 'shipments', 'shipment_status', shipment_status FROM shipments
    UNION ALL SELECT 'refunds', unnest(['refund_reason', 'refund_status']), unnest([refund_reason, refund_status])
        FROM refunds
),
spelled AS (
    SELECT *, strip(value) AS spelling, true AS is_row,
        mode(strip(value)) OVER (PARTITION BY table_name, column_name, lower(strip(value))) AS usual
    FROM cells
)
SELECT table_name, column_name, count(is_row) AS row_count, count(is_row) - count(value) AS null_rows,
    count(*) FILTER (spelling = '') AS blank_rows,
    count(*) FILTER (spelling <> '' AND spelling <> value) AS padded_rows,
    count(*) FILTER (spelling <> usual) AS off_case_rows, count(DISTINCT nullif(lower(spelling), '')) AS distinct_values
FROM (VALUES ('shop_users', 'home_pincode'), ('shop_users', 'device_id'), ('shop_sessions', 'channel'),
             ('shop_sessions', 'device'), ('shop_orders', 'payment_method'), ('shop_orders', 'coupon_id'),
             ('shop_orders', 'shipping_pincode'), ('payments', 'payment_status'), ('shipments', 'shipment_status'),
             ('refunds', 'refund_reason'), ('refunds', 'refund_status')) watched(table_name, column_name)
LEFT JOIN spelled USING (table_name, column_name)
GROUP BY table_name, column_name
