WITH children AS (
    SELECT 'orders_users' AS relation, user_id::VARCHAR AS key FROM clean_orders
    UNION ALL SELECT 'orders_sessions', session_id::VARCHAR FROM clean_orders
    UNION ALL SELECT 'orders_coupons', nullif(coupon_id, 'none') FROM clean_orders
    UNION ALL SELECT 'items_products', strip(product_id) FROM order_items
    UNION ALL SELECT 'items_orders', order_id::VARCHAR FROM order_items
    UNION ALL SELECT 'payments_orders', order_id::VARCHAR FROM payments
    UNION ALL SELECT 'shipments_orders', order_id::VARCHAR FROM shipments
    UNION ALL SELECT 'refunds_orders', order_id::VARCHAR FROM refunds
),
parents AS (
    SELECT 'users' AS target, user_id::VARCHAR AS key FROM current_users
    UNION ALL SELECT 'sessions', session_id::VARCHAR FROM current_sessions
    UNION ALL SELECT 'coupons', coupon_id FROM coupon_dimension
    UNION ALL SELECT 'products', product_id FROM product_catalog
    UNION ALL SELECT 'orders', order_id::VARCHAR FROM clean_orders
),
matched AS (
    SELECT *, (SELECT count(*) FROM parents p WHERE p.key = c.key AND target = split_part(relation, '_', 2)) AS partners
    FROM children c
)
SELECT relation, count(partners) AS child_rows, count(partners) - count(key) AS null_keys,
    count(key) FILTER (partners = 0) AS orphan_rows, count(*) FILTER (partners = 1) AS single_rows,
    count(*) FILTER (partners > 1) AS fanout_rows, count(DISTINCT key) FILTER (partners = 0) AS orphan_keys
FROM unnest(['orders_users', 'orders_sessions', 'orders_coupons', 'items_products', 'items_orders', 'payments_orders',
             'shipments_orders', 'refunds_orders']) relations(relation)
LEFT JOIN matched USING (relation)
GROUP BY relation
