WITH purchases AS (
    SELECT order_id, strip(product_id) AS product_id, user_id, sum(coalesce(qty, 1))::BIGINT AS units
    FROM order_items JOIN clean_orders USING (order_id)
    GROUP BY 1, 2, 3
)
SELECT *, median(units) OVER peers AS usual_units, count(*) OVER peers AS product_orders,
    units / sum(units) OVER peers AS unit_share
FROM purchases
WHERE product_id <> '' AND units > 0
WINDOW peers AS (PARTITION BY product_id)
QUALIFY product_orders >= 5 AND units >= 10 * usual_units
