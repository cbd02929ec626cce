WITH without AS (
    SELECT l.reason_code, c.order_id, bool_or(c.signal_no = l.signal_no) AS fired,
        round_even(sum(if(c.signal_no = l.signal_no, 0, points)::DECIMAL(4, 1))::DOUBLE, 0) AS score
    FROM signal_list l LEFT JOIN signal_contributions c ON true
    GROUP BY ALL
)
SELECT reason_code, count(*) FILTER (fired) AS fired_orders,
    avg(bad_outcome_flag) FILTER (fired) AS bad_rate_fired, avg(bad_outcome_flag) FILTER (NOT fired) AS bad_rate_quiet,
    bad_rate_fired / nullif(bad_rate_quiet, 0) AS lift,
    count(*) FILTER (risk_band <> CASE WHEN score < 30 THEN 'Low' WHEN score < 50 THEN 'Medium' ELSE 'High' END)
        AS band_changes,
    count(*) FILTER (risk_band = 'High' AND score < 50) AS high_orders_lost,
    coalesce(sum(loss_amount) FILTER (risk_band = 'High' AND score < 50), 0)::DECIMAL(28, 2) AS loss_missed
FROM without LEFT JOIN scored_orders USING (order_id)
GROUP BY reason_code
