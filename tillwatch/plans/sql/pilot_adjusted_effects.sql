WITH amounts AS (
    SELECT pilot, m.user_id, treated, order_ts < joined_ts AS is_earlier,
        unnest(['orders', 'revenue', 'bad_orders', 'loss']) AS metric,
        unnest([1, net_amount, bad_outcome_flag, loss_amount]) AS amount
    FROM pilot_members m
    LEFT JOIN clean_orders o ON o.user_id = m.user_id
        AND order_ts >= joined_ts - INTERVAL 112 DAY AND order_ts < joined_ts + INTERVAL 28 DAY
    LEFT JOIN order_outcomes USING (order_id)
),
per_user AS (
    SELECT pilot, metric, treated, user_id, coalesce(sum(amount) FILTER (is_earlier), 0)::DOUBLE AS x,
        coalesce(sum(amount) FILTER (NOT is_earlier), 0)::DOUBLE AS y
    FROM amounts GROUP BY ALL
),
centred AS (
    SELECT *, x - avg(x) OVER arm AS dx, y - avg(y) OVER arm AS dy FROM per_user
    WINDOW arm AS (PARTITION BY pilot, metric, treated)
),
slopes AS (
    SELECT pilot, metric, coalesce(sum(dx * dy) / nullif(sum(dx * dx), 0), 0) AS slope FROM centred GROUP BY ALL
),
arms AS (
    SELECT pilot, metric, treated, slope, count(*) AS n, avg(x) AS mean_x, avg(y) AS mean_y,
        avg(y - slope * x) AS mean_z, var_samp(x) AS var_x, var_samp(y) AS var_y, var_samp(y - slope * x) AS var_z
    FROM per_user JOIN slopes USING (pilot, metric) GROUP BY ALL
)
SELECT pilot, metric, coalesce(c.n, 0) AS control_users, coalesce(t.n, 0) AS treatment_users,
    t.mean_x - c.mean_x AS earlier_gap, sqrt(t.var_x / t.n + c.var_x / c.n) AS earlier_error,
    t.mean_y - c.mean_y AS raw_effect, sqrt(t.var_y / t.n + c.var_y / c.n) AS raw_error,
    coalesce(t.slope, c.slope) AS slope,
    t.mean_z - c.mean_z AS effect, sqrt(t.var_z / t.n + c.var_z / c.n) AS std_error,
    1 - (std_error / nullif(raw_error, 0)) ** 2 AS variance_removed
FROM (FROM arms WHERE NOT treated) c FULL JOIN (FROM arms WHERE treated) t USING (pilot, metric)
