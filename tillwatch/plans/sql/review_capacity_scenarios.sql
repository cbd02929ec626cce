WITH queued AS (
    SELECT *, order_ts::DATE AS order_date,
        100 * (row_number() OVER (PARTITION BY order_date ORDER BY risk_score DESC, net_amount DESC, order_id) - 1)
            / count(*) OVER (PARTITION BY order_date) AS percent_ahead
    FROM point_in_time_scores JOIN clean_orders USING (order_id) JOIN order_outcomes USING (order_id)
),
daily AS (
    SELECT reviewed_percent, count(*) AS reviewed, min(risk_score) AS cut_off, sum(bad_outcome_flag) AS bad,
        sum(loss_amount) AS loss
    FROM (SELECT *, unnest([1, 2, 5, 10, 20]) AS reviewed_percent FROM queued)
    WHERE percent_ahead < reviewed_percent
    GROUP BY reviewed_percent, order_date
)
SELECT reviewed_percent, sum(reviewed)::BIGINT AS reviews, max(reviewed) AS peak_daily_reviews,
    avg(cut_off) AS avg_cut_off_score, sum(bad)::BIGINT AS bad_orders_caught, sum(bad) / sum(reviewed) AS hit_rate,
    sum(loss)::DECIMAL(28, 2) AS loss_caught,
    sum(loss)::DOUBLE / (SELECT nullif(sum(loss_amount), 0) FROM queued) AS loss_share
FROM daily
GROUP BY reviewed_percent
