WITH weeks AS (
    SELECT week_start, count(*) AS orders, (max(week_start) OVER () - week_start) // 7 AS age_weeks
    FROM clean_orders WHERE week_start IS NOT NULL GROUP BY week_start
),
parts AS (
    SELECT week_start, age_weeks, greatest((happened::DATE - week_start) // 7, 0) AS lag, loss
    FROM (
        SELECT week_start, refund_ts AS happened, refund_amount AS loss FROM refunds JOIN clean_orders USING (order_id)
        UNION ALL
        SELECT week_start, min(shipment_ts), net_amount FROM shipments JOIN clean_orders USING (order_id)
        WHERE cod_flag = 1 AND lower(shipment_status) LIKE '%rto%' GROUP BY order_id, week_start, net_amount
    ) JOIN weeks USING (week_start)
),
growths AS (
    SELECT k, sum(loss) FILTER (lag <= k) AS with_lag, sum(loss) FILTER (lag < k) AS without_lag
    FROM (SELECT DISTINCT lag AS k FROM parts) JOIN parts ON age_weeks >= k
    GROUP BY k
    HAVING with_lag > 0 AND without_lag > 0
),
totals AS (
    SELECT week_start, orders, age_weeks,
        coalesce(sum(loss) FILTER (lag <= age_weeks), 0)::DECIMAL(28, 2) AS known_loss,
        coalesce(sum(loss), 0)::DECIMAL(28, 2) AS hindsight_loss
    FROM weeks LEFT JOIN parts USING (week_start, age_weeks)
    GROUP BY 1, 2, 3
)
SELECT week_start, orders, age_weeks, known_loss,
    known_loss * (SELECT coalesce(product(with_lag / without_lag), 1) FROM growths WHERE k > age_weeks)
        AS projected_loss,
    hindsight_loss
FROM totals
