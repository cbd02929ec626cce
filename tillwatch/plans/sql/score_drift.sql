WITH binned AS (
    SELECT week_start, bin, count(*) FILTER (least(risk_score // 10, 9) = bin) AS placed
    FROM (SELECT week_start, risk_score, unnest(range(10)) AS bin FROM scored_orders)
    GROUP BY ALL
),
shares AS (
    SELECT w.week_start, sum(p.placed) AS earlier, count(p.placed) AS weeks,
        (w.placed + 0.5)::DOUBLE / sum(w.placed + 0.5) OVER (PARTITION BY w.week_start) AS share,
        (earlier + 0.5)::DOUBLE / sum(earlier + 0.5) OVER (PARTITION BY w.week_start) AS usual
    FROM binned w LEFT JOIN binned p ON p.bin = w.bin AND p.week_start BETWEEN w.week_start - 28 AND w.week_start - 7
    GROUP BY w.week_start, w.bin, w.placed
)
SELECT week_start, orders, avg_risk, sum(earlier)::BIGINT AS baseline_orders,
    sum((share - usual) * ln(share / usual)) AS stability_index, max(weeks) AS baseline_weeks,
    greatest(0.1::DOUBLE, 21.67 / orders + 21.67 / baseline_orders) AS drift_threshold,
    baseline_weeks = 4 AND stability_index >= drift_threshold AS drifted
FROM (SELECT week_start, count(*) AS orders, avg(risk_score) AS avg_risk FROM scored_orders GROUP BY ALL)
JOIN shares USING (week_start)
GROUP BY week_start, orders, avg_risk
