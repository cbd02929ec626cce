WITH totals AS (
    SELECT order_id, count(DISTINCT product_id) AS products, sum(qty) AS qty FROM line_categories GROUP BY ALL
),
leading_category AS (
    SELECT order_id, category FROM line_categories GROUP BY order_id, category
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sum(qty) DESC, category) = 1
)
SELECT order_id, coalesce(products, 0) AS item_count, coalesce(qty, 0)::BIGINT AS total_qty,
    coalesce(category, 'unknown') AS top_category
FROM (SELECT DISTINCT order_id FROM shop_orders)
LEFT JOIN totals USING (order_id)
LEFT JOIN leading_category USING (order_id)
