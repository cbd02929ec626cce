WITH states AS (
    SELECT shipping_pincode, week_start, (sum(count(*)) OVER so_far)::BIGINT AS placed,
        (sum(count(*) FILTER (returned)) OVER so_far)::BIGINT AS came_back,
        placed >= 3 AND 5 * came_back >= placed AS listed
    FROM returned_orders
    WHERE order_ts IS NOT NULL AND shipping_pincode NOT IN ('unknown', '')
    GROUP BY shipping_pincode, week_start
    WINDOW so_far AS (PARTITION BY shipping_pincode ORDER BY week_start)
),
listed_weeks AS (
    SELECT *, (SELECT min(week_start) FROM states later
               WHERE later.shipping_pincode = s.shipping_pincode AND later.week_start > s.week_start
                   AND NOT later.listed) AS valid_to
    FROM states s WHERE listed
)
SELECT shipping_pincode, min(week_start) AS valid_from, valid_to, min(placed) AS orders_at_entry,
    min(came_back) AS rto_at_entry
FROM listed_weeks
GROUP BY shipping_pincode, valid_to
