SELECT order_id, product_id, coalesce(qty, 1) AS qty, coalesce(lower(category), 'unknown') AS category
FROM (SELECT order_id, strip(product_id) AS product_id, qty FROM order_items)
LEFT JOIN product_catalog USING (product_id)
