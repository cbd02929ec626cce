-- The isotonic fit at a score is the largest, over lower ends, of the smallest mean label over upper ends.
WITH counts AS (
    SELECT risk_score, count(*) AS labelled, sum(label) AS fraud
    FROM order_risk_scores JOIN order_labels USING (order_id) GROUP BY ALL
),
spans AS (
    SELECT a.risk_score AS low, b.risk_score AS high,
        sum(b.fraud) OVER widening / sum(b.labelled) OVER widening AS mean
    FROM counts a JOIN counts b ON b.risk_score >= a.risk_score
    WINDOW widening AS (PARTITION BY a.risk_score ORDER BY b.risk_score)
),
fitted AS (
    SELECT high, max(smallest) AS probability
    FROM (SELECT high, min(mean) OVER (PARTITION BY low ORDER BY high DESC) AS smallest FROM spans) GROUP BY high
)
SELECT risk_score::INT AS risk_score, coalesce(labelled, 0) AS labelled_orders,
    coalesce(fraud, 0)::BIGINT AS fraud_orders,
    coalesce((SELECT arg_max(probability, high) FROM fitted WHERE high <= risk_score),
             (SELECT arg_min(probability, high) FROM fitted)) AS fraud_probability
FROM range(101) scores(risk_score) LEFT JOIN counts USING (risk_score)
