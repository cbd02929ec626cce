SELECT order_id, least(round_even(total::DOUBLE, 0), 100)::INT AS risk_score,
    CASE WHEN risk_score < 30 THEN 'Low' WHEN risk_score < 50 THEN 'Medium' ELSE 'High' END AS risk_band,
    coalesce(codes[1], '') AS reason_1, coalesce(codes[2], '') AS reason_2, coalesce(codes[3], '') AS reason_3
FROM (
    SELECT order_id, sum(points::DECIMAL(4, 1)) AS total, list(reason_code ORDER BY points DESC, signal_no) AS codes
    FROM signal_contributions GROUP BY order_id
)
