WITH members AS (
    SELECT pilot, user_id, min(arm) = 'treatment' AS treated, min(assigned_ts) AS since,
        since + INTERVAL 28 DAY AS until
    FROM (
        SELECT unnest([lower(strip(pilot)), NULL]) AS pilot, lower(strip(arm)) AS arm, user_id, assigned_ts
        FROM pilot_assignments
    )
    WHERE arm IN ('control', 'treatment')
    GROUP BY 1, 2
    HAVING count(DISTINCT arm) = 1
),
periods AS (
    SELECT pilot, user_id, treated, month_start, greatest(since, month_start) AS opens,
        least(until, month_start + INTERVAL 1 MONTH) AS closes
    FROM (
        SELECT *, unnest(range(date_trunc('month', since), until, INTERVAL 1 MONTH)) AS month_start FROM members
    )
),
exposure AS (
    SELECT pilot, month_start, treated, (epoch_us(closes) - epoch_us(opens)) / 86400e6 AS span,
        (SELECT sum(loss_amount) FROM clean_orders o JOIN order_outcomes USING (order_id)
         WHERE o.user_id = p.user_id AND order_ts >= opens AND order_ts < closes) AS loss
    FROM periods p
)
SELECT pilot, month_start::DATE AS month_start, coalesce(sum(span) FILTER (NOT treated), 0) AS control_days,
    coalesce(sum(span) FILTER (treated), 0) AS treatment_days,
    coalesce(sum(loss) FILTER (NOT treated), 0)::DECIMAL(28, 2) AS control_loss,
    coalesce(sum(loss) FILTER (treated), 0)::DECIMAL(28, 2) AS post_control_loss,
    control_loss * treatment_days / nullif(control_days, 0) AS baseline_loss,
    baseline_loss - post_control_loss AS loss_prevented
FROM exposure
GROUP BY 1, 2
