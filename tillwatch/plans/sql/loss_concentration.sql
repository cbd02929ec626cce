WITH ranked AS (
    SELECT entity_type, count(*) AS placed, sum(loss_amount) AS loss,
        100 * (row_number() OVER (PARTITION BY entity_type ORDER BY sum(loss_amount) DESC, entity) - 1)
            / count(*) OVER (PARTITION BY entity_type) AS percent_ahead
    FROM (
        SELECT loss_amount, unnest(['user', 'device', 'pincode']) AS entity_type,
            unnest([o.user_id::VARCHAR, device_id, shipping_pincode]) AS entity
        FROM clean_orders o JOIN order_accounts USING (order_id) JOIN order_outcomes USING (order_id)
    )
    WHERE entity NOT IN ('unknown', '')
    GROUP BY entity_type, entity
)
SELECT entity_type, top_percent, count(*) FILTER (percent_ahead < top_percent) AS entities,
    sum(loss) FILTER (percent_ahead < top_percent)::DECIMAL(28, 2) AS loss_amount,
    loss_amount::DOUBLE / nullif(sum(loss), 0) AS loss_share,
    sum(placed) FILTER (percent_ahead < top_percent) / sum(placed) AS order_share
FROM (SELECT *, unnest([1, 5, 10, 20]) AS top_percent FROM ranked)
GROUP BY entity_type, top_percent
